-- uses: order_page_rows
SELECT response_id, entry_no, run_id,
       timezone('Europe/Moscow', instant)::DATE AS date,
       nm_id,
       nullif(regexp_extract(article, 'wild[0-9]+'), '') AS local_vendor_code,
       article AS vendor_code,
       id, supply_id, address,
       try_cast(scan_price AS DECIMAL(10, 3)) AS scan_price,
       try_cast(price::DECIMAL(20, 0) * 0.01 AS DECIMAL(10, 3)) AS price,
       try_cast(converted_price::DECIMAL(20, 0) * 0.01 AS DECIMAL(10, 3)) AS converted_price,
       comment, delivery_type, order_uid, color_code, rid,
       timezone('UTC', instant) AS created_at,
       timezone('Europe/Moscow', instant) AS created_at_msk,
       if(offices = [], '', translate(array_to_string(['''' || x || '''' FOR x IN offices], ', '), '[]', ''))
           AS offices,
       if(skus = [], '', translate(array_to_string(['''' || x || '''' FOR x IN skus], ', '), '[]', '')) AS skus,
       warehouse_id, chrt_id, currency_code, converted_currency_code, cargo_type, is_zero_order,
       if(flags = [], '', array_to_string(
           ['''' || f.key || ''': ' || CASE WHEN f.value THEN 'True' WHEN NOT f.value THEN 'False' ELSE 'None' END
            FOR f IN flags], ', ')) AS options,
       office_id, account
FROM (
    SELECT *, try_cast(created_at AS TIMESTAMPTZ) AS instant, map_entries(options::JSON::MAP(VARCHAR, BOOLEAN)) AS flags
    FROM order_page_rows
)
