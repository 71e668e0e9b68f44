-- Each distinct response of an order chain, with the response at which the chain ends and how.
WITH pages AS (
    SELECT DISTINCT *,
           CASE WHEN http_status = 200 AND json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS good
    FROM order_responses
    WHERE endpoint = 'orders'
), marked AS (
    SELECT *,
           CASE WHEN good THEN if(coalesce((body ->> 'next')::BIGINT, 0) = 0, 'complete', NULL)
                WHEN http_status BETWEEN 400 AND 499 AND http_status != 429 THEN 'refused'
                WHEN NOT lag(good, 1) OVER chain AND NOT lag(good, 2) OVER chain THEN 'gave_up' END AS stop
    FROM pages
    WINDOW chain AS (PARTITION BY run_id, account ORDER BY response_id)
)
SELECT *,
       min(response_id) FILTER (stop IS NOT NULL) OVER chain AS end_id,
       coalesce(arg_min(stop, response_id) FILTER (stop IS NOT NULL) OVER chain, 'unfinished') AS ending
FROM marked
WINDOW chain AS (PARTITION BY run_id, account)
