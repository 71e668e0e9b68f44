SELECT id, coalesce(account, '0') AS account, coalesce(name, '0') AS name,
       coalesce(destination_office_id, 0) AS destination_office_id, coalesce(cargo_type, 0) AS cargo_type, closed_at
FROM supplies_data
