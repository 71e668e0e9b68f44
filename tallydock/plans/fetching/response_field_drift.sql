-- uses: landed_responses
WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY endpoint) AS all_entries
    FROM (
        SELECT endpoint, fetched_at,
               unnest(if(endpoint = 'supplies',
                         json_extract(doc, '$.supplies[*]'), json_extract(doc, '$.orders[*]'))) AS e
        FROM landed_responses
        WHERE http_status = 200 AND endpoint IN ('orders', 'statuses', 'supplies', 'supply_orders')
    )
    WHERE json_type(e) = 'OBJECT'
)
SELECT endpoint, field, count(*) AS present, count(*) FILTER (json_type(e, field) = 'NULL') AS null_values,
       any_value(all_entries) - count(*) AS absent, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM (SELECT *, unnest(json_keys(e)) AS field FROM entries)
GROUP BY endpoint, field
