WITH RECURSIVE {{snapshot_staging}}, {{stored_warehouse}}, {{replayed_loads}}
SELECT customer_sk, customer_id, start_date, end_date, is_current, previous_start,
    full_name, email, phone, full_address, data_hash
FROM opened
