-- uses: sticker_lines, document_list_rows, current_task_status
WITH act AS (
    SELECT * FROM sticker_lines
    SEMI JOIN (FROM document_list_rows WHERE category = 'act-income-mp') USING (account, document)
    QUALIFY row_number() OVER (PARTITION BY order_number, sticker, document_number ORDER BY origin DESC) = 1
)
SELECT status.account, id, supplier_status, wb_status, seen_at, count(*) AS act_lines, min(date) AS act_date
FROM current_task_status status JOIN act ON act.account = status.account AND order_number = id::VARCHAR
WHERE supplier_status = 'cancel' OR wb_status IN ('canceled', 'canceled_by_client', 'declined_by_client')
GROUP BY ALL
