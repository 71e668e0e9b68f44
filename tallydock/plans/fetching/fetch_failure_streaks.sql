-- uses: landed_responses
WITH followed AS (
    SELECT source, response_id, account, endpoint, http_status, fetched_at,
           min(response_id) FILTER (http_status = 200) OVER later AS recovery_id,
           arg_min(fetched_at, response_id) FILTER (http_status = 200) OVER later AS recovered_at
    FROM landed_responses
    WHERE source != 'act_downloads'
    WINDOW later AS (PARTITION BY source, account, endpoint ORDER BY response_id DESC)
)
SELECT source, min(response_id) AS first_response_id, account, endpoint, count(*) AS failures,
       count(*) FILTER (http_status = 429) AS rate_limited, arg_min(fetched_at, response_id) AS started_at, recovered_at
FROM followed
WHERE http_status != 200
GROUP BY source, account, endpoint, recovery_id, recovered_at
HAVING failures >= 3
