-- uses: order_chain_responses
SELECT response_id, run_id, account, unnest(listed) AS e, generate_subscripts(listed, 1)::INT AS entry_no
FROM (SELECT *, json_extract(if(good, body, NULL), '$.orders[*]') AS listed FROM order_chain_responses)
WHERE end_id IS NULL OR response_id <= end_id
