-- uses: act_headers, act_register
SELECT header,
       header IN ('№ п\п', 'Номер заказа', 'Ед. изм.', 'Фактически принято - Стикер/этикетка', ' - Кол-во',
                  'Товар (наименование)', 'Фактически принято - баркод', ' - артикул продавца', ' - сорт, размер',
                  ' - КИЗ', ' - ШК короба', ' - кол-во', ' - ШК товара') AS known,
       count(DISTINCT (response_id, document, workbook)) AS workbooks,
       min(date) AS first_date,
       max(date) AS last_date
FROM act_headers JOIN act_register USING (response_id, document, workbook)
WHERE is_latest AND header != ''
GROUP BY header
