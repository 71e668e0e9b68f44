-- uses: supply_order_rows
SELECT DISTINCT supply_id, id AS order_id FROM supply_order_rows WHERE supply_id IS NOT NULL
