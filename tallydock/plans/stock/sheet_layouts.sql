-- The column, counted from 1, of each sheet's key, its four measures and its two shortage columns.
SELECT sheet_id,
       list_max([i FOR i IN range(1, len(cells) + 1) IF cells[i] ILIKE '%wild%']) AS key_at,
       [list_position(cells, name || chr(10) || '(сервис)')
        FOR name IN ['Физ остаток', 'Свободный остаток', 'Резерв ФБС', 'Резерв ФБО']] AS targets,
       list_position(cells, 'Дефицит_код') AS code_at,
       list_position(cells, 'Дефицит_шт') AS units_at
FROM stock_sheet
WHERE row_idx = 1
