-- uses: load_fbs_acts, fbs_act_days
SELECT day, if(day > '2025-09-20', 1, 2) AS attempt,
       count(DISTINCT (account, document)) FILTER (document IS NOT NULL) AS documents, count(sticker) AS table_rows
FROM (SELECT DATE '2025-09-02' + unnest(range(29))::INT AS day)
LEFT JOIN fbs_act_days USING (day)
LEFT JOIN load_fbs_acts USING (account, document)
GROUP BY day
