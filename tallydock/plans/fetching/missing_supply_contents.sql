-- uses: supply_fetch_worklist
WITH answers AS (
    SELECT DISTINCT response_id, account, supply_id, http_status, fetched_at,
           CASE WHEN http_status = 200 AND json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS good
    FROM supply_responses
    WHERE endpoint = 'supply_orders'
)
SELECT supply_id, account, count(response_id) AS attempts,
       arg_max(http_status, response_id) AS last_http_status, max(fetched_at) AS last_attempt_at
FROM supply_fetch_worklist LEFT JOIN answers USING (supply_id, account)
GROUP BY ALL
HAVING count(*) FILTER (good) = 0
