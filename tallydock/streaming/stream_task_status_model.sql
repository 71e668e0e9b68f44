-- uses: load_task_status_model
SELECT * FROM load_task_status_model
