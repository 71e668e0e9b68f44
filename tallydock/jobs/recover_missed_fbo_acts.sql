-- uses: box_lines, act_register, document_list_rows
WITH listed AS (
    SELECT account, document, min(created_at)::DATE AS created_on,
           bool_or(fetched_at::DATE - created_at::DATE = 1) AS taken
    FROM document_list_rows WHERE category = 'act-income' GROUP BY ALL
), repaired AS (
    SELECT * FROM box_lines SEMI JOIN listed USING (account, document)
    QUALIFY vendor_code IS NULL OR document_number IS NULL
         OR row_number() OVER (PARTITION BY vendor_code, box_barcode, document_number, shk_id ORDER BY origin DESC) = 1
), downloaded AS (
    SELECT account, document, count(DISTINCT response_id) AS copies FROM act_register GROUP BY ALL
)
SELECT account, document, created_on, coalesce(copies, 0) AS copies,
       count(box_barcode) AS table_rows, coalesce(sum(quantity), 0)::BIGINT AS quantity
FROM listed LEFT JOIN downloaded USING (account, document) LEFT JOIN repaired USING (account, document)
WHERE taken IS NOT TRUE
GROUP BY ALL
