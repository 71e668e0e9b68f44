-- uses: act_sheet_cells
WITH books AS (
    SELECT response_id, account, document, workbook,
           coalesce(any_value(value) FILTER (sheet_row = 3 AND sheet_col = 4),
                    any_value(value) FILTER (sheet_row = 3 AND sheet_col = 6), 'Нет даты') AS date_text
    FROM act_sheet_cells
    GROUP BY ALL
)
SELECT response_id, account, document, workbook,
       nullif(regexp_extract(document, '([0-9]+)\.zip', 1), '') AS document_number,
       date_text,
       try_strptime(concat_ws('-', parts.y, parts.m, parts.d), '%Y-%m-%d')::DATE AS date,
       response_id = max(response_id) OVER (PARTITION BY account, document) AS is_latest
FROM (
    SELECT *, regexp_extract(replace(replace(replace(date_text, '"', ''), 'г.', ''), 'г', ''),
                             '^[\s\pZ]*(\d\d?)[. ](\d\d?)[. ](\d{4})[\s\pZ]*$', ['d', 'm', 'y']) AS parts
    FROM books
)
