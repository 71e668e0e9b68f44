-- uses: task_status_winners
SELECT account, supply_id, count(*) AS order_count, count(scan_price) AS priced_orders,
       (coalesce(sum(scan_price), 0) * 0.01)::DECIMAL(20, 2) AS scan_total
FROM (
    SELECT * FROM task_status_winners
    WHERE wb_status != 'NaN' AND (wb_status = 'waiting' AND supplier_status = 'cancel') IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY account, id ORDER BY response_id DESC, entry_no DESC) = 1
)
GROUP BY ALL
