-- uses: latest_order_status, order_products
WITH queue AS (
    SELECT order_id, local_vendor_code AS product_id, created_at AS waiting_since,
           row_number() OVER (PARTITION BY local_vendor_code ORDER BY created_at, order_id) AS queue_no
    FROM (SELECT DISTINCT * FROM latest_order_status WHERE status = 'NEW') JOIN order_products USING (order_id)
    WHERE local_vendor_code IS NOT NULL
)
SELECT *, queue_no <= (SELECT coalesce(sum(available_quantity), 0) FROM stock_balances b
                       WHERE warehouse_id = 1 AND b.product_id = queue.product_id) AS covered
FROM queue
