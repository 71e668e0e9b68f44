-- Each distinct response of a supply chain, with the response at which the chain ends and how.
WITH pages AS (
    SELECT *,
           CASE WHEN http_status = 200 AND json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS good,
           count(*) FILTER (http_status = 200) OVER (PARTITION BY run_id, account ORDER BY response_id) AS stretch
    FROM (SELECT DISTINCT * FROM supply_responses WHERE endpoint = 'supplies')
), marked AS (
    SELECT *,
           CASE WHEN good
                THEN if(coalesce(json_array_length(body, '$.supplies'), 0) = 0 OR (body ->> 'next') = '0',
                        'complete', NULL)
                WHEN http_status IN (400, 401, 403) THEN 'refused'
                WHEN count(*) FILTER (http_status NOT IN (0, 200))
                     OVER (PARTITION BY run_id, account, stretch ORDER BY response_id) = 10 THEN 'gave_up' END AS stop
    FROM pages
)
SELECT *,
       min(response_id) FILTER (stop IS NOT NULL) OVER chain AS end_id,
       coalesce(arg_min(stop, response_id) FILTER (stop IS NOT NULL) OVER chain, 'unfinished') AS ending
FROM marked
WINDOW chain AS (PARTITION BY run_id, account)
