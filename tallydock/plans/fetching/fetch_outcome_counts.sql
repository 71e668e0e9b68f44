-- uses: landed_responses
SELECT account, endpoint, outcome, count(*) AS responses,
       coalesce(sum(records) FILTER (outcome = 'ok'), 0)::BIGINT AS records, max(fetched_at) AS last_fetched_at
FROM (
    SELECT account, endpoint, fetched_at,
           CASE WHEN http_status = 200 AND json_type(doc) = 'OBJECT' THEN 'ok'
                WHEN http_status = 200 AND endpoint = 'reshipments' AND json_type(doc) = 'ARRAY'
                     AND list_has_all(['OBJECT'], json_type(doc, '$[*]')) THEN 'ok'
                WHEN http_status = 200 THEN 'unreadable'
                WHEN http_status = 0 THEN 'network'
                WHEN http_status = 429 THEN 'rate_limited'
                WHEN http_status IN (400, 401) OR http_status = 403 AND endpoint IN ('supplies', 'supply_orders')
                THEN 'fatal'
                WHEN http_status BETWEEN 400 AND 499 THEN 'client_error'
                WHEN http_status >= 500 THEN 'server_error'
                ELSE 'other' END AS outcome,
           CASE WHEN endpoint IN ('orders', 'statuses', 'supply_orders', 'reshipments')
                THEN len(json_type(doc, '$.orders[*]')) + len(json_type(doc, '$[*].orders[*]'))
                WHEN endpoint = 'supplies' THEN json_array_length(doc, '$.supplies')
                WHEN endpoint = 'list' THEN json_array_length(doc, '$.data.documents')
                WHEN endpoint = 'categories' THEN json_array_length(doc, '$.data.categories') END AS records
    FROM landed_responses
)
GROUP BY ALL
