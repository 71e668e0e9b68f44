-- uses: load_reshipments, last_sent_by_account, load_fbs_acts
SELECT due.order_id, due.account, due.supply_id AS missed_supply_id, due.date AS reported_on,
       sent.supply_id AS current_supply_id,
       (due.supply_id != sent.supply_id) IS TRUE AS moved,
       EXISTS (FROM load_fbs_acts act WHERE act.account = due.account AND order_number = due.order_id::VARCHAR)
           AS accepted
FROM load_reshipments due LEFT JOIN last_sent_by_account sent ON sent.account = due.account AND id = order_id
WHERE order_id IS NOT NULL
