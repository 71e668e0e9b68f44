-- uses: last_listed_tasks, current_task_status, last_sent_by_account, load_supplies, load_fbs_acts, load_reshipments
SELECT task.account, task.id, task.created_at, task.local_vendor_code, wb_status, sent.supply_id, supply.scan_dt,
       (SELECT min(act.date) FROM load_fbs_acts act
        WHERE act.account = task.account AND order_number = task.id::VARCHAR) AS act_date,
       EXISTS (FROM load_reshipments due WHERE due.account = task.account AND due.order_id = task.id) AS reshipped
FROM last_listed_tasks task
LEFT JOIN current_task_status USING (account, id)
LEFT JOIN last_sent_by_account sent USING (account, id)
LEFT JOIN load_supplies supply ON supply.id = sent.supply_id
