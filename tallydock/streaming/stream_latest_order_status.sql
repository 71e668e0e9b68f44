-- uses: latest_order_status
SELECT order_id, created_at, list_sort(list_distinct(list(status))) AS statuses
FROM latest_order_status
GROUP BY ALL
