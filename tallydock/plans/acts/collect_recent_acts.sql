-- uses: recent_act_lines
SELECT account, document, workbook, sheet_row, document_number, num, order_number, unit, sticker, fbs_quantity,
       product_name, barcode, vendor_code, size, kiz, box_barcode, fbo_quantity, shk_id
FROM recent_act_lines
WHERE num IS DISTINCT FROM 'Итого'
