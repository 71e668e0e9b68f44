-- uses: supply_order_rows
SELECT account, id, supply_id FROM supply_order_rows
QUALIFY row_number() OVER (PARTITION BY account, id ORDER BY response_id DESC, entry_no DESC) = 1
