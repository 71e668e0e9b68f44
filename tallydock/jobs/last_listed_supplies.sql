-- uses: supply_page_rows
SELECT * FROM supply_page_rows
QUALIFY row_number() OVER (PARTITION BY id ORDER BY response_id DESC, entry_no DESC) = 1
