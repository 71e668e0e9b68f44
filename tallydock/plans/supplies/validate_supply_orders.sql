-- uses: supply_order_rows, delivered_supply_orders
WITH texts AS (
    UNPIVOT supply_order_rows
    ON supply_id, order_uid, local_vendor_code, article, color_code, rid, offices, skus, options, account
    INTO NAME column_name VALUE text
), amounts AS (
    SELECT response_id, entry_no, (e ->> 'id')::BIGINT AS id,
           unnest(['price', 'converted_price', 'scan_price']) AS column_name,
           unnest([(e -> 'price'), (e -> 'convertedPrice'), (e -> 'scanPrice')]) AS amount
    FROM delivered_supply_orders
)
SELECT response_id, entry_no, column_name, id, 'too_long' AS problem FROM texts WHERE length(text) > 255
UNION ALL
SELECT response_id, entry_no, column_name, id, 'not_number'
FROM amounts
WHERE json_type(amount) IN ('VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT')
UNION ALL
SELECT response_id, entry_no, column_name, id, 'overflow'
FROM amounts
WHERE column_name != 'scan_price' AND abs(try_cast(amount::VARCHAR || '' AS DOUBLE)) >= 1e10
UNION ALL
SELECT response_id, entry_no, 'created_at', id, 'bad_time'
FROM supply_order_rows JOIN delivered_supply_orders USING (response_id, entry_no)
WHERE created_at IS NULL AND (e ->> 'createdAt') IS NOT NULL
