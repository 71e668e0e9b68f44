-- uses: clean_assembly_tasks, task_status_rows
WITH first_in_run AS (
    SELECT task.*, supplier_status, wb_status
    FROM clean_assembly_tasks task LEFT JOIN task_status_rows USING (run_id, account, id)
    QUALIFY row_number() OVER (
        PARTITION BY run_id, id, supplier_status, wb_status ORDER BY task.response_id, task.entry_no) = 1
)
SELECT *
FROM first_in_run
QUALIFY supplier_status IS NULL OR wb_status IS NULL
     OR row_number() OVER (PARTITION BY id, supplier_status, wb_status ORDER BY response_id DESC) = 1
