-- uses: last_sent_by_order, load_fbs_acts
SELECT account, supply_id, count(*) AS order_count, count(*) FILTER (confirmed) AS accepted,
       coalesce(sum(converted_price) FILTER (NOT confirmed), 0)::DECIMAL(20, 2) AS unaccepted_value
FROM (SELECT *, order_number IN (SELECT order_number FROM load_fbs_acts) AS confirmed FROM last_sent_by_order)
GROUP BY ALL
