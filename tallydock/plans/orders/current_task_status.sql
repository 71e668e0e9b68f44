-- uses: task_status_rows
SELECT account, id, supplier_status, wb_status, fetched_at AS seen_at
FROM task_status_rows
WHERE wb_status IS NOT NULL AND wb_status != 'NaN'
QUALIFY row_number() OVER (PARTITION BY account, id ORDER BY response_id DESC, entry_no DESC) = 1
