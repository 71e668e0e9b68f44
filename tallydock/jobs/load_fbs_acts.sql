-- uses: sticker_lines, fbs_act_days
SELECT * EXCLUDE (origin) FROM sticker_lines SEMI JOIN fbs_act_days USING (account, document)
QUALIFY row_number() OVER (PARTITION BY order_number, sticker, document_number ORDER BY origin DESC) = 1
