-- uses: document_list_rows, act_register
SELECT account, document, count(*) AS times_listed, min(fetched_at) AS first_listed_at
FROM document_list_rows ANTI JOIN act_register USING (account, document)
WHERE category IN ('act-income', 'act-income-mp')
GROUP BY ALL
