-- uses: supply_order_rows
SELECT *, id::VARCHAR AS order_number FROM supply_order_rows
QUALIFY row_number() OVER (PARTITION BY id ORDER BY response_id DESC, entry_no DESC) = 1
