-- uses: supply_page_rows
WITH taken AS (
    SELECT * FROM supply_page_rows
    SEMI JOIN (SELECT run_id, account FROM supply_page_rows GROUP BY ALL HAVING count(*) = count(DISTINCT id))
        USING (run_id, account)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY response_id DESC) = 1
)
SELECT * EXCLUDE (response_id, entry_no, run_id), NULL::TIMESTAMP AS created_at_db, run_id FROM taken
UNION ALL BY NAME
SELECT * FROM supplies_data ANTI JOIN taken USING (id)
