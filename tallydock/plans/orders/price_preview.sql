-- uses: clean_assembly_tasks
SELECT response_id, entry_no, nm_id, price, converted_price, scan_price
FROM clean_assembly_tasks
ORDER BY response_id, entry_no
LIMIT 5
