-- uses: task_status_winners
SELECT date, nm_id, local_vendor_code, vendor_code, id, supplier_status, wb_status, supply_id, address, scan_price,
       price, converted_price, comment, delivery_type, order_uid, color_code, rid, created_at, created_at_msk, offices,
       skus, warehouse_id, chrt_id, currency_code, converted_currency_code, cargo_type, is_zero_order, options,
       office_id, account
FROM task_status_winners
