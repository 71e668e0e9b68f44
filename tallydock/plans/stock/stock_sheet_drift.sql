-- uses: stock_sheet_rows, stock_ledger
SELECT *,
       ledger_value - nullif(regexp_extract(sheet_text, '^[\s\pZ]*(-?\d{1,15})[\s\pZ]*$', 1), '')::BIGINT AS difference
FROM (
    SELECT sheet_id, row_idx,
           unnest(['physical', 'free', 'reserve_fbs', 'reserve_fbo']) AS measure,
           product_id,
           unnest([s.physical, s.free, s.reserve_fbs, s.reserve_fbo]) AS sheet_text,
           unnest([l.physical, l.free, l.reserve_fbs, l.reserve_fbo]) AS ledger_value
    FROM stock_sheet_rows s JOIN stock_ledger l USING (product_id)
)
WHERE sheet_text != ledger_value::VARCHAR
