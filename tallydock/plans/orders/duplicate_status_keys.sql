-- uses: order_page_rows, task_status_rows
SELECT run_id,
       sum(n)::BIGINT AS pairs,
       count(*) FILTER (n > 1) AS repeated_keys,
       (sum(n) - count(*))::BIGINT AS duplicates
FROM (
    SELECT run_id, count(*) AS n
    FROM order_page_rows LEFT JOIN task_status_rows USING (run_id, account, id)
    GROUP BY run_id, id, supplier_status, wb_status
)
GROUP BY run_id
