-- uses: last_listed_tasks, current_task_status
SELECT date, account, local_vendor_code,
       count(*) AS order_count,
       count(*) FILTER (wb_status = 'sold') AS sold,
       count(*) FILTER (wb_status IN ('canceled', 'canceled_by_client', 'declined_by_client')) AS canceled,
       coalesce(sum(converted_price) FILTER (wb_status = 'sold'), 0)::DECIMAL(20, 3) AS sold_value
FROM last_listed_tasks LEFT JOIN current_task_status USING (account, id)
GROUP BY ALL
