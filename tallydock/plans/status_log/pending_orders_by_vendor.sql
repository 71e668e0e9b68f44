-- uses: latest_order_status, order_products
SELECT local_vendor_code,
       count(*) AS total_orders,
       count(*) FILTER (status = 'IN_TECHNICAL_SUPPLY') AS in_technical_supply_count,
       count(*) FILTER (status = 'NEW') AS new_count
FROM latest_order_status JOIN order_products USING (order_id)
WHERE status IN ('NEW', 'IN_TECHNICAL_SUPPLY')
GROUP BY ALL
