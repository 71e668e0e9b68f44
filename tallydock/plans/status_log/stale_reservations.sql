-- uses: latest_order_status, current_task_status
SELECT DISTINCT account, order_id, status, created_at AS pending_since, supplier_status, wb_status
FROM latest_order_status JOIN current_task_status ON id = order_id
WHERE status IN ('NEW', 'IN_TECHNICAL_SUPPLY')
  AND (supplier_status = 'cancel'
       OR wb_status IN ('sold', 'defect', 'canceled', 'canceled_by_client', 'declined_by_client'))
