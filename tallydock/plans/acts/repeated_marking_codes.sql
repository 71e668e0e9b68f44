-- uses: act_lines, act_register
SELECT kiz, count(DISTINCT (account, document)) AS acts, count(DISTINCT account) AS accounts,
       count(*) AS line_count, min(date) AS first_date, max(date) AS last_date
FROM act_lines JOIN act_register USING (response_id, account, document, workbook)
WHERE is_latest AND kiz IS NOT NULL AND box_barcode IS NOT NULL
GROUP BY kiz
HAVING acts >= 2
