-- uses: order_chain_responses, supply_chain_responses, order_page_rows, supply_page_rows
WITH chains AS (
    SELECT endpoint, run_id, account, ending,
           count(*) FILTER (end_id IS NULL OR response_id <= end_id) AS responses_used,
           count(*) FILTER (response_id > end_id) AS responses_ignored
    FROM (FROM order_chain_responses UNION ALL BY NAME FROM supply_chain_responses)
    GROUP BY ALL
), kept AS (
    SELECT 'orders' AS endpoint, run_id, account, count(*) AS entries FROM order_page_rows GROUP BY ALL
    UNION ALL
    SELECT 'supplies', run_id, account, count(*) FROM supply_page_rows GROUP BY ALL
)
SELECT chains.*, coalesce(entries, 0) AS entries_kept FROM chains LEFT JOIN kept USING (endpoint, run_id, account)
