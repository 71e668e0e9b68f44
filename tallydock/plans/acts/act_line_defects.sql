-- uses: act_lines, act_register
WITH lines AS (
    SELECT *, sticker != 'Итого' AS fbs, box_barcode IS NOT NULL AS fbo,
           [regexp_extract(text, '^[\s\pZ]*([+-]?\d+)[\s\pZ]*$', 1)
            FOR text IN [num, coalesce(fbo_quantity, '1'), coalesce(shk_id, '0')]] AS digits,
           [try_cast(trunc(try_cast(trim(text) AS DOUBLE)) AS INT) FOR text IN [num, fbs_quantity]] AS cut
    FROM act_lines JOIN act_register USING (response_id, account, document, workbook)
    WHERE is_latest
), checked AS (
    SELECT *, unnest([
        if(try_cast(digits[1] AS INT) IS NOT NULL AND sticker IS NULL AND NOT fbo, 'no_sticker_or_box', NULL),
        if(fbs AND order_number IS NULL, 'no_order_number', NULL),
        if(fbo AND vendor_code IS NULL, 'no_vendor_code', NULL),
        if(fbs AND cut[1] IS NULL OR fbo AND try_cast(digits[1] AS INT) IS NULL, 'bad_line_number', NULL),
        if(fbs AND cut[2] IS NULL OR fbo AND try_cast(digits[2] AS INT) IS NULL, 'bad_quantity', NULL),
        if(fbo AND try_cast(digits[3] AS BIGINT) IS NULL, 'bad_item_code', NULL)]) AS defect
    FROM lines
)
SELECT account, document, workbook, sheet_row, defect, num, order_number, sticker, vendor_code, box_barcode, shk_id,
       coalesce(fbs_quantity, fbo_quantity) AS quantity
FROM checked
WHERE defect IS NOT NULL
