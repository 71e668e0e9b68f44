-- uses: task_status_rows
SELECT id, account, supplier_status, wb_status, fetched_at, NULL::VARCHAR AS note FROM task_status_rows
