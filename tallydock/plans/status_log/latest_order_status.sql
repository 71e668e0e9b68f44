SELECT order_id, status, created_at FROM order_status_log
QUALIFY created_at = max(created_at) OVER (PARTITION BY order_id)
