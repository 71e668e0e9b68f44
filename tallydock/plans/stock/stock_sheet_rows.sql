-- uses: sheet_layouts
SELECT sheet_id, row_idx,
       if(key_at > 0, coalesce(cells[key_at], ''), NULL) AS product_id,
       if(targets[1] > 0, coalesce(cells[targets[1]], ''), NULL) AS physical,
       if(targets[2] > 0, coalesce(cells[targets[2]], ''), NULL) AS free,
       if(targets[3] > 0, coalesce(cells[targets[3]], ''), NULL) AS reserve_fbs,
       if(targets[4] > 0, coalesce(cells[targets[4]], ''), NULL) AS reserve_fbo
FROM stock_sheet LEFT JOIN sheet_layouts USING (sheet_id)
WHERE row_idx > 1
