-- uses: order_products
WITH as_of_each_day AS (
    SELECT * FROM (SELECT *, DATE '2025-09-02' + unnest(range(29))::INT AS day FROM order_status_log)
    WHERE created_at::DATE <= day
    QUALIFY created_at = max(created_at) OVER (PARTITION BY day, order_id)
)
SELECT day, local_vendor_code,
       count(*) FILTER (status = 'NEW') AS new_count,
       count(*) FILTER (status = 'IN_TECHNICAL_SUPPLY') AS in_technical_supply_count
FROM as_of_each_day JOIN order_products USING (order_id)
WHERE status IN ('NEW', 'IN_TECHNICAL_SUPPLY')
GROUP BY ALL
