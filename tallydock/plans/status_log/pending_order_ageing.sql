-- uses: latest_order_status, order_products
SELECT local_vendor_code, status,
       count(*) FILTER (created_at > '2025-09-30') AS under_1d,
       count(*) FILTER (created_at <= '2025-09-30' AND created_at > '2025-09-26') AS from_1d_to_5d,
       count(*) FILTER (created_at <= '2025-09-26') AS from_5d,
       min(created_at) AS oldest_since
FROM (SELECT DISTINCT * FROM latest_order_status) LEFT JOIN order_products USING (order_id)
WHERE status IN ('NEW', 'IN_TECHNICAL_SUPPLY')
GROUP BY ALL
