-- uses: act_lines, act_register, document_list_rows
SELECT * EXCLUDE (response_id, date, is_latest)
FROM act_lines
JOIN act_register USING (response_id, account, document, workbook)
SEMI JOIN (
    SELECT account, document FROM document_list_rows
    WHERE category IN ('act-income', 'act-income-mp') AND created_at::DATE BETWEEN '2025-09-21' AND '2025-10-01'
) USING (account, document)
WHERE is_latest
