-- Each entry with an id in the distinct good answers about a supply's orders, as JSON.
WITH answers AS (
    SELECT DISTINCT response_id, account, supply_id,
           json_extract(if(json_valid(body), body, NULL), '$.orders[*]') AS listed
    FROM supply_responses
    WHERE endpoint = 'supply_orders' AND http_status = 200
)
SELECT response_id, entry_no, account, supply_id, e
FROM (SELECT *, unnest(listed) AS e, generate_subscripts(listed, 1)::INT AS entry_no FROM answers)
WHERE (e ->> 'id') IS NOT NULL
