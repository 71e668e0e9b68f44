-- uses: order_products
SELECT order_id, local_vendor_code AS product_id, min(created_at) AS placed_at
FROM order_status_log JOIN order_products USING (order_id)
GROUP BY ALL
