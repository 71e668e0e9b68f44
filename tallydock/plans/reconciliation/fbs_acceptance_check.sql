-- uses: last_sent_by_order, load_fbs_acts
SELECT order_number, sent.supply_id, sent.account,
       count(sticker) AS line_count,
       coalesce(sum(quantity), 0)::BIGINT AS accepted_quantity,
       min(date) AS first_act_date,
       CASE WHEN count(id) = 0 THEN 'not_sent'
            WHEN count(sticker) = 0 THEN 'not_accepted'
            WHEN count(sticker) = 1 THEN 'accepted'
            ELSE 'accepted_repeatedly' END AS verdict
FROM last_sent_by_order sent FULL JOIN load_fbs_acts USING (order_number)
GROUP BY ALL
