-- uses: load_supply_orders
SELECT * FROM load_supply_orders
