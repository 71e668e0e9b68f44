-- uses: act_lines, act_register
SELECT coalesce(try_cast(trunc(try_cast(trim(num) AS DOUBLE)) AS INT), 0) AS num,
       coalesce(order_number, 'None') AS order_number,
       unit, sticker,
       coalesce(try_cast(trunc(try_cast(trim(fbs_quantity) AS DOUBLE)) AS INT), 0) AS quantity,
       document,
       coalesce(nullif(regexp_extract(document, 'act-income-mp-([0-9]+)\.zip', 1), ''), 'None') AS document_number,
       date, account,
       (response_id, document, workbook, sheet_row) AS origin
FROM act_lines JOIN act_register USING (response_id, account, document, workbook)
WHERE sticker != 'Итого'
