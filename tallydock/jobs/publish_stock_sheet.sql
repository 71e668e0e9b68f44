-- uses: sheet_layouts, stock_ledger
SELECT sheet_id, row_idx,
       if(row_idx > 1 AND product_id IS NOT NULL,
          [CASE i WHEN targets[1] THEN physical::VARCHAR
                  WHEN targets[2] THEN free::VARCHAR
                  WHEN targets[3] THEN reserve_fbs::VARCHAR
                  WHEN targets[4] THEN reserve_fbo::VARCHAR
                  ELSE if(i > len(cells), '', cells[i]) END
           FOR i IN range(1, greatest(len(cells), list_max(targets)) + 1)],
          cells) AS cells
FROM stock_sheet LEFT JOIN sheet_layouts USING (sheet_id) LEFT JOIN stock_ledger ON product_id = cells[key_at]
