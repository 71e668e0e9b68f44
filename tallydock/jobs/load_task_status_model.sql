-- uses: load_task_status_model_unfiltered
SELECT * REPLACE (price AS scan_price)
FROM load_task_status_model_unfiltered
WHERE wb_status != 'NaN' AND (wb_status = 'waiting' AND supplier_status = 'cancel') IS NOT TRUE
