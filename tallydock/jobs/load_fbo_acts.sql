-- uses: box_lines, document_list_rows
SELECT * EXCLUDE (origin) FROM box_lines
SEMI JOIN (
    FROM document_list_rows WHERE category = 'act-income' AND fetched_at::DATE - created_at::DATE = 1
) USING (account, document)
QUALIFY vendor_code IS NULL OR document_number IS NULL
     OR row_number() OVER (PARTITION BY vendor_code, box_barcode, document_number, shk_id ORDER BY origin DESC) = 1
