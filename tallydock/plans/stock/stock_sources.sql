-- uses: pending_orders_by_vendor
WITH balances AS (
    SELECT product_id, sum(physical_quantity) AS physical, sum(available_quantity) AS available
    FROM stock_balances
    WHERE warehouse_id = 1
    GROUP BY ALL
), reserves AS (
    SELECT product_id,
           sum(list_sum([r.current_reserve FOR r IN delivery_type_data IF r.reserve_type = 'ФБС'])) AS fbs,
           sum(list_sum([r.current_reserve FOR r IN delivery_type_data IF r.reserve_type = 'ФБО'])) AS fbo
    FROM stock_reserves
    GROUP BY product_id
), products AS (
    SELECT product_id FROM balances
    UNION SELECT product_id FROM reserves
    UNION SELECT local_vendor_code FROM pending_orders_by_vendor
)
SELECT p.product_id,
       coalesce(physical, 0)::BIGINT AS physical,
       coalesce(available, 0)::BIGINT AS available,
       coalesce(fbs, 0)::BIGINT AS fbs,
       coalesce(fbo, 0)::BIGINT AS fbo,
       coalesce(new_count, 0) AS new_count,
       coalesce(total_orders, 0) AS total_orders
FROM products p
LEFT JOIN balances b ON b.product_id IS NOT DISTINCT FROM p.product_id
LEFT JOIN reserves r ON r.product_id IS NOT DISTINCT FROM p.product_id
LEFT JOIN pending_orders_by_vendor ON local_vendor_code IS NOT DISTINCT FROM p.product_id
