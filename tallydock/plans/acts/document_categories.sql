WITH latest AS (
    SELECT account, json_extract(arg_max(body, response_id), '$.data.categories[*]') AS listed
    FROM document_responses
    WHERE endpoint = 'categories' AND http_status = 200 AND json_type(if(json_valid(body), body, NULL)) = 'OBJECT'
    GROUP BY account
)
SELECT account, entry_no, e ->> 'name' AS name, e ->> 'title' AS title
FROM (SELECT account, unnest(listed) AS e, generate_subscripts(listed, 1)::INT AS entry_no FROM latest)
