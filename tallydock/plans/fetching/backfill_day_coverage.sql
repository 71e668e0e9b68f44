-- uses: document_list_rows
SELECT c.account, day,
       count(DISTINCT response_id) AS requests,
       count(DISTINCT response_id) FILTER (http_status != 200) AS failed_requests,
       (SELECT count(DISTINCT service_name) FROM document_list_rows d
        WHERE d.account = c.account AND d.category = 'act-income-mp' AND d.created_at::DATE = day) AS documents
FROM (SELECT account, DATE '2025-09-02' + unnest(range(29))::INT AS day FROM seller_accounts WHERE has_token) c
LEFT JOIN document_responses r
    ON r.account = c.account AND endpoint = 'list' AND category = 'act-income-mp'
    AND day BETWEEN begin_date AND end_date
GROUP BY c.account, day
