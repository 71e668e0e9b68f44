-- uses: order_entries
SELECT response_id, entry_no, (e ->> 'id')::BIGINT AS id,
       coalesce(try_cast((e -> 'price')::VARCHAR || '' AS DOUBLE) / 100, 0) AS price,
       coalesce(try_cast((e -> 'convertedPrice')::VARCHAR || '' AS DOUBLE) / 100, 0) AS converted_price,
       coalesce(try_cast((e -> 'scanPrice')::VARCHAR || '' AS DOUBLE) / 100, 0) AS scan_price
FROM order_entries
WHERE (e ->> 'id') IS NOT NULL
