-- uses: supply_order_rows
WITH RECURSIVE contents AS (
    SELECT DISTINCT supply_id, id FROM supply_order_rows WHERE supply_id IS NOT NULL
), reach(supply_id, other) AS (
    SELECT supply_id, supply_id FROM contents
    UNION
    SELECT reach.supply_id, b.supply_id
    FROM reach JOIN contents a ON a.supply_id = reach.other JOIN contents b USING (id)
)
SELECT reach.supply_id, min(other) AS group_id,
       count(DISTINCT other) AS group_supplies, count(DISTINCT id) AS group_orders
FROM reach JOIN contents ON contents.supply_id = reach.other
GROUP BY reach.supply_id
