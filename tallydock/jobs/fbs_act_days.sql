-- uses: document_list_rows
SELECT account, document, max(created_at)::DATE AS day
FROM document_list_rows
WHERE category = 'act-income-mp' AND created_at::DATE BETWEEN '2025-09-02' AND '2025-09-30'
GROUP BY ALL
