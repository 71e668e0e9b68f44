-- uses: order_entries
SELECT response_id, entry_no, run_id, account,
       (e ->> 'id')::BIGINT AS id,
       (e ->> 'nmId')::BIGINT AS nm_id,
       (e ->> 'chrtId')::BIGINT AS chrt_id,
       e ->> 'article' AS article,
       e ->> 'supplyId' AS supply_id,
       e ->> 'address' AS address,
       try_cast((e -> 'scanPrice')::VARCHAR || '' AS BIGINT) AS scan_price,
       try_cast((e -> 'price')::VARCHAR || '' AS BIGINT) AS price,
       try_cast((e -> 'convertedPrice')::VARCHAR || '' AS BIGINT) AS converted_price,
       e ->> 'comment' AS comment,
       e ->> 'deliveryType' AS delivery_type,
       e ->> 'orderUid' AS order_uid,
       e ->> 'colorCode' AS color_code,
       e ->> 'rid' AS rid,
       e ->> 'createdAt' AS created_at,
       (e -> 'offices')::VARCHAR[] AS offices,
       (e -> 'skus')::VARCHAR[] AS skus,
       (e ->> 'warehouseId')::INT AS warehouse_id,
       (e ->> 'officeId')::INT AS office_id,
       (e ->> 'currencyCode')::INT AS currency_code,
       (e ->> 'convertedCurrencyCode')::INT AS converted_currency_code,
       (e ->> 'cargoType')::INT AS cargo_type,
       (e ->> 'isZeroOrder')::BOOLEAN AS is_zero_order,
       e ->> 'options' AS options
FROM order_entries
WHERE (e ->> 'id') IS NOT NULL
