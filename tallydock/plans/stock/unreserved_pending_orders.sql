-- uses: latest_order_status
SELECT * FROM (
    SELECT DISTINCT order_id, created_at AS waiting_since, article_id, local_vendor_code,
           CASE WHEN task_id IS NULL THEN 'no_task'
                WHEN nm_id IS NULL THEN 'no_article'
                WHEN local_vendor_code IS NULL OR local_vendor_code = '' THEN 'no_code'
                WHEN NOT EXISTS (FROM stock_balances WHERE product_id = local_vendor_code) THEN 'unknown_product'
           END AS reason
    FROM latest_order_status LEFT JOIN assembly_task ON task_id = order_id LEFT JOIN article ON nm_id = article_id
    WHERE status = 'NEW'
)
WHERE reason IS NOT NULL
