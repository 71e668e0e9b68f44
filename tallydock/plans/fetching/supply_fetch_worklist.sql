SELECT id AS supply_id, account
FROM supplies_data JOIN seller_accounts USING (account)
WHERE has_token AND created_at > '2025-09-20'
