-- uses: last_listed_supplies
SELECT n.closed_at, n.scan_dt, n.reject_dt, o.destination_office_id, id, o.name, o.created_at, o.cargo_type, n.done,
       o.account, o.created_at_db
FROM last_listed_supplies n LEFT JOIN supplies_data o USING (id)
UNION ALL BY NAME
SELECT * FROM supplies_data ANTI JOIN last_listed_supplies USING (id)
