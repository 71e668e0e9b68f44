-- uses: recent_act_lines
SELECT account, document, workbook, sheet_row,
       nullif(regexp_extract(document, 'act-income-mp-([0-9]+)\.zip', 1), '') AS document_number,
       regexp_replace(replace(date_text, ' г.', ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS date_text,
       num, order_number, unit, sticker, fbs_quantity,
       product_name, barcode, vendor_code, size, kiz, box_barcode, fbo_quantity, shk_id
FROM recent_act_lines
WHERE sticker IS DISTINCT FROM 'Итого'
