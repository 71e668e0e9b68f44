-- The distinct responses of all four logs; doc is the body if it is valid JSON.
SELECT *, if(json_valid(body), body, NULL) AS doc
FROM (
    SELECT 'order_responses' AS source, * FROM order_responses
    UNION BY NAME SELECT 'supply_responses' AS source, * FROM supply_responses
    UNION BY NAME SELECT 'document_responses' AS source, * FROM document_responses
    UNION BY NAME SELECT 'act_downloads' AS source, 'download' AS endpoint, * FROM act_downloads
)
