-- uses: act_sheet_cells, act_headers
SELECT response_id, account, document, workbook, sheet_row,
       any_value(value) FILTER (header = '№ п\п') AS num,
       any_value(value) FILTER (header = 'Номер заказа') AS order_number,
       any_value(value) FILTER (header = 'Ед. изм.') AS unit,
       any_value(value) FILTER (header = 'Фактически принято - Стикер/этикетка') AS sticker,
       any_value(value) FILTER (header = ' - Кол-во') AS fbs_quantity,
       any_value(value) FILTER (header = 'Товар (наименование)') AS product_name,
       any_value(value) FILTER (header = 'Фактически принято - баркод') AS barcode,
       any_value(value) FILTER (header = ' - артикул продавца') AS vendor_code,
       any_value(value) FILTER (header = ' - сорт, размер') AS size,
       any_value(value) FILTER (header = ' - КИЗ') AS kiz,
       any_value(value) FILTER (header = ' - ШК короба') AS box_barcode,
       any_value(value) FILTER (header = ' - кол-во') AS fbo_quantity,
       any_value(value) FILTER (header = ' - ШК товара') AS shk_id
FROM act_sheet_cells
LEFT JOIN (SELECT response_id, document, workbook, header, min(sheet_col) AS sheet_col FROM act_headers GROUP BY ALL)
    USING (response_id, document, workbook, sheet_col)
WHERE sheet_row >= 13
GROUP BY ALL
