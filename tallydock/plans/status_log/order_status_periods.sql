WITH starts AS (
    SELECT * FROM (SELECT DISTINCT * FROM order_status_log WHERE status IS NOT NULL AND created_at IS NOT NULL)
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY created_at, status DESC)
)
SELECT order_id, row_number() OVER history AS period_no, status, created_at AS valid_from,
       lead(created_at) OVER history AS valid_to, lead(status) OVER history AS next_status
FROM starts
WINDOW history AS (PARTITION BY order_id ORDER BY created_at, status DESC)
