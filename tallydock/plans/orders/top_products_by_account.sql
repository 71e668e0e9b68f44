-- uses: last_listed_tasks
SELECT account,
       row_number() OVER (PARTITION BY account ORDER BY ordered_value DESC, local_vendor_code)::INT AS place,
       local_vendor_code, order_count, ordered_value
FROM (
    SELECT account, local_vendor_code, count(*) AS order_count,
           sum(coalesce(converted_price, 0))::DECIMAL(20, 3) AS ordered_value
    FROM last_listed_tasks
    WHERE local_vendor_code IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
