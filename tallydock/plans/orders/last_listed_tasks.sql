-- uses: clean_assembly_tasks
SELECT * FROM clean_assembly_tasks
QUALIFY row_number() OVER (PARTITION BY account, id ORDER BY response_id DESC, entry_no DESC) = 1
