WITH pages AS (
    SELECT DISTINCT *,
           CASE WHEN http_status = 200 AND json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS good,
           json_extract(if(good, body, NULL), '$.data.documents[*]') AS listed
    FROM document_responses
    WHERE endpoint = 'list'
), used AS (
    SELECT * FROM pages
    QUALIFY 0 = count(*) FILTER (if(good, len(listed) < 50, http_status IN (0, 200) OR http_status >= 500)) OVER (
        PARTITION BY run_id, account, category, begin_date, end_date
        ORDER BY response_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT response_id, entry_no, run_id, account, fetched_at,
       category AS doc_type,
       e ->> 'serviceName' AS service_name,
       (e ->> 'serviceName') || '.zip' AS document,
       e ->> 'category' AS category,
       timezone('UTC', try_cast(e ->> 'creationTime' AS TIMESTAMPTZ)) AS created_at
FROM (SELECT *, unnest(listed) AS e, generate_subscripts(listed, 1)::INT AS entry_no FROM used)
WHERE (e ->> 'serviceName') IS NOT NULL
