-- uses: stock_sheet_drift, sheet_layouts
WITH cells AS (
    SELECT *, targets[list_position(['physical', 'free', 'reserve_fbs', 'reserve_fbo'], measure)] AS col
    FROM stock_sheet_drift JOIN sheet_layouts USING (sheet_id)
), addressed AS (
    SELECT *, row_number() OVER (PARTITION BY sheet_id ORDER BY row_idx, col) - 1 AS place,
           if(col > 702, chr(65 + (col - 703) // 676), '') || if(col > 26, chr(65 + (col - 27) // 26 % 26), '')
               || chr(65 + (col - 1) % 26) || row_idx AS address
    FROM cells
)
SELECT sheet_id, (place // 1000)::INT AS batch_no, count(*)::INT AS cell_count,
       to_json({valueInputOption: 'RAW',
                data: list({'range': address, 'values': [[ledger_value]]} ORDER BY place)})::VARCHAR AS payload
FROM addressed
GROUP BY ALL
