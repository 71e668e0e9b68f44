SELECT date_trunc('hour', fetched_at) AS hour_start, account, endpoint,
       count(DISTINCT response_id) AS responses,
       count(DISTINCT response_id) FILTER (http_status != 200) AS failed,
       count(DISTINCT response_id) FILTER (http_status = 429) AS rate_limited
FROM order_responses
GROUP BY ALL
