-- uses: order_page_rows
SELECT run_id, account, (place // 1000)::INT AS batch_no, count(*)::INT AS id_count,
       '{"orders":[' || string_agg(id::VARCHAR, ',' ORDER BY place) || ']}' AS payload
FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, account ORDER BY response_id, entry_no) - 1 AS place
    FROM order_page_rows JOIN seller_accounts USING (account)
    WHERE has_token
)
GROUP BY ALL
