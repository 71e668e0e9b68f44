-- uses: load_supplies
SELECT * FROM load_supplies
