-- uses: sheet_layouts, stock_sheet_rows, stock_ledger
WITH items AS (
    SELECT *, 1 + row_number() OVER (PARTITION BY sheet_id ORDER BY free, product_id) AS row_idx
    FROM (
        SELECT DISTINCT sheet_id, product_id, l.free, code_at, units_at
        FROM stock_sheet_rows JOIN stock_ledger l USING (product_id) JOIN sheet_layouts USING (sheet_id)
        WHERE product_id != '' AND l.free < 0 AND code_at > 0 AND units_at > 0
    )
)
SELECT sheet_id, row_idx,
       if(product_id IS NULL, cells,
          [CASE i WHEN code_at THEN product_id
                  WHEN units_at THEN abs(free)::VARCHAR
                  ELSE if(i <= len(cells), cells[i], '') END
           FOR i IN range(1, greatest(len(cells), code_at, units_at) + 1)]) AS cells
FROM stock_sheet FULL JOIN items USING (sheet_id, row_idx)
