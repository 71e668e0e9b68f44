-- uses: act_sheet_cells
SELECT response_id, document, workbook, sheet_col,
       coalesce(any_value(text) FILTER (sheet_row = 9), '')
           || coalesce(' - ' || nullif(any_value(text) FILTER (sheet_row = 10), ''), '') AS header
FROM (SELECT *, regexp_replace(value, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS text FROM act_sheet_cells)
WHERE sheet_row IN (9, 10)
GROUP BY ALL
