-- uses: act_lines, act_register
WITH lines AS (
    SELECT *, [regexp_extract(text, '^[\s\pZ]*([+-]?\d+)[\s\pZ]*$', 1)
               FOR text IN [num, coalesce(fbo_quantity, '1'), coalesce(shk_id, '0')]] AS digits
    FROM act_lines JOIN act_register USING (response_id, account, document, workbook)
    WHERE box_barcode IS NOT NULL
), typed AS (
    SELECT try_cast(digits[1] AS INT) AS num, product_name, unit, barcode, vendor_code, size,
           coalesce(kiz, 'Нет КИЗов') AS kiz, box_barcode, try_cast(digits[2] AS INT) AS quantity, document,
           document_number, date, try_cast(digits[3] AS BIGINT) AS shk_id, account,
           (response_id, document, workbook, sheet_row) AS origin
    FROM lines
)
SELECT * FROM typed WHERE num IS NOT NULL AND quantity IS NOT NULL AND shk_id IS NOT NULL
