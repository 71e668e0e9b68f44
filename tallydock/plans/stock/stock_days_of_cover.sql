-- uses: stock_ledger, placed_orders
SELECT product_id, free, orders_28d, 28 * greatest(free, 0) / nullif(orders_28d, 0) AS days_of_cover
FROM (
    SELECT product_id, free, count(*) FILTER (placed_at >= '2025-09-03' AND placed_at < '2025-10-01') AS orders_28d
    FROM stock_ledger LEFT JOIN placed_orders USING (product_id)
    WHERE product_id IS NOT NULL
    GROUP BY ALL
)
