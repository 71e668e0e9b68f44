WITH answers AS (
    SELECT DISTINCT response_id, run_id, account, fetched_at,
           json_extract(if(json_valid(body), body, NULL), '$.orders[*]') AS listed
    FROM order_responses
    WHERE endpoint = 'statuses' AND http_status = 200
)
SELECT response_id, entry_no, run_id, account, fetched_at,
       (e ->> 'id')::BIGINT AS id, e ->> 'supplierStatus' AS supplier_status, e ->> 'wbStatus' AS wb_status
FROM (SELECT *, unnest(listed) AS e, generate_subscripts(listed, 1)::INT AS entry_no FROM answers)
WHERE (e ->> 'id') IS NOT NULL
