-- uses: load_supplies, supply_page_rows
SELECT id, change, if(change = 'update', differing, '') AS changed_columns
FROM (
    SELECT n.id,
           concat_ws(',',
               if(n.account IS DISTINCT FROM o.account, 'account', NULL),
               if(n.cargo_type IS DISTINCT FROM o.cargo_type, 'cargo_type', NULL),
               if(n.closed_at IS DISTINCT FROM o.closed_at, 'closed_at', NULL),
               if(n.created_at IS DISTINCT FROM o.created_at, 'created_at', NULL),
               if(n.destination_office_id IS DISTINCT FROM o.destination_office_id, 'destination_office_id', NULL),
               if(n.done IS DISTINCT FROM o.done, 'done', NULL),
               if(n.name IS DISTINCT FROM o.name, 'name', NULL),
               if(n.reject_dt IS DISTINCT FROM o.reject_dt, 'reject_dt', NULL),
               if(n.scan_dt IS DISTINCT FROM o.scan_dt, 'scan_dt', NULL)) AS differing,
           CASE WHEN o.id IS NULL THEN 'insert'
                WHEN n.id NOT IN (SELECT id FROM supply_page_rows) THEN 'unlisted'
                WHEN differing != '' THEN 'update'
                ELSE 'unchanged' END AS change
    FROM load_supplies n LEFT JOIN supplies_data o ON o.id = n.id
)
