-- uses: last_listed_supplies
SELECT * EXCLUDE (response_id, entry_no, run_id) FROM last_listed_supplies
UNION ALL BY NAME
SELECT * FROM supplies_data ANTI JOIN last_listed_supplies USING (id)
