-- uses: delivered_supply_orders
SELECT response_id, entry_no, supply_id,
       try_cast((e -> 'scanPrice')::VARCHAR || '' AS DECIMAL(38, 10)) AS scan_price,
       e ->> 'orderUid' AS order_uid,
       nullif(regexp_extract(e ->> 'article', 'wild[0-9]+'), '') AS local_vendor_code,
       e ->> 'article' AS article,
       e ->> 'colorCode' AS color_code,
       e ->> 'rid' AS rid,
       timezone('UTC', try_cast(e ->> 'createdAt' AS TIMESTAMPTZ)) AS created_at,
       if(places = [], '', translate(array_to_string(['''' || x || '''' FOR x IN places], ', '), '[]', '')) AS offices,
       if(codes = [], '', translate(array_to_string(['''' || x || '''' FOR x IN codes], ', '), '[]', '')) AS skus,
       (e ->> 'id')::BIGINT AS id,
       (e ->> 'warehouseId')::INT AS warehouse_id,
       (e ->> 'nmId')::BIGINT AS nm_id,
       (e ->> 'chrtId')::BIGINT AS chrt_id,
       try_cast(try_cast((e -> 'price')::VARCHAR || '' AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(10, 2)) AS price,
       try_cast(try_cast((e -> 'convertedPrice')::VARCHAR || '' AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(10, 2))
           AS converted_price,
       (e ->> 'currencyCode')::INT AS currency_code,
       (e ->> 'convertedCurrencyCode')::INT AS converted_currency_code,
       (e ->> 'cargoType')::INT AS cargo_type,
       (e ->> 'isZeroOrder')::BOOLEAN AS is_zero_order,
       if(flags = [], '', array_to_string(
           ['''' || f.key || ''': ' || CASE WHEN f.value THEN 'True' WHEN NOT f.value THEN 'False' ELSE 'None' END
            FOR f IN flags], ', ')) AS options,
       account
FROM (
    SELECT *, (e -> 'offices')::VARCHAR[] AS places, (e -> 'skus')::VARCHAR[] AS codes,
           map_entries((e -> 'options')::MAP(VARCHAR, BOOLEAN)) AS flags
    FROM delivered_supply_orders
)
