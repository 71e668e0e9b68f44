-- uses: order_page_rows, task_status_rows
SELECT account, count(id) AS tasks, count(id) FILTER (answered IS NULL) AS tasks_without_status,
       count(id) = 0 AS skipped
FROM seller_accounts
LEFT JOIN (SELECT DISTINCT account, id FROM order_page_rows) USING (account)
LEFT JOIN (SELECT DISTINCT account, id, true AS answered FROM task_status_rows) USING (account, id)
WHERE has_token
GROUP BY account
