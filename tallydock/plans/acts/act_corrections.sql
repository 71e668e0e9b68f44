-- uses: sticker_lines, box_lines, act_register
WITH copies AS (
    SELECT account, document, max(response_id) AS newest FROM act_register GROUP BY ALL HAVING min(response_id) < newest
), held AS (
    SELECT account, document, order_number, sticker, vendor_code, box_barcode, shk_id, keyless,
           origin[1] = newest AS is_latest, if(keyless, sum(quantity), last(quantity ORDER BY origin)) AS quantity
    FROM (
        SELECT *, false AS keyless FROM sticker_lines
        UNION ALL BY NAME
        SELECT *, vendor_code IS NULL OR document_number IS NULL AS keyless FROM box_lines
    ) JOIN copies USING (account, document)
    GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9
), compared AS (
    SELECT * EXCLUDE (is_latest, quantity),
           (sum(quantity) FILTER (NOT is_latest))::BIGINT AS earlier_quantity,
           (sum(quantity) FILTER (is_latest))::BIGINT AS latest_quantity
    FROM held
    GROUP BY ALL
)
SELECT * EXCLUDE (keyless),
       CASE WHEN earlier_quantity IS NULL THEN 'added' WHEN latest_quantity IS NULL THEN 'withdrawn'
            WHEN keyless THEN 'repeated' ELSE 'recounted' END AS change
FROM compared
WHERE keyless OR earlier_quantity IS DISTINCT FROM latest_quantity
