WITH answers AS (
    SELECT DISTINCT response_id, account, fetched_at, if(json_valid(body), body, NULL) AS doc,
           json_extract(doc, '$.orders[*]') || json_extract(doc, '$[*].orders[*]') AS listed
    FROM supply_responses
    WHERE endpoint = 'reshipments' AND http_status = 200
), entries AS (
    SELECT *, unnest(listed) AS e, generate_subscripts(listed, 1) AS place
    FROM answers
    WHERE list_has_all(['OBJECT'], json_type(doc, '$[*]'))
)
SELECT e ->> 'supplyId' AS supply_id, (e ->> 'orderId')::BIGINT AS order_id, fetched_at::DATE AS date, account
FROM entries
WHERE len(json_keys(e)) > 0
QUALIFY order_id IS NULL OR row_number() OVER (PARTITION BY order_id, account ORDER BY response_id DESC, place DESC) = 1
