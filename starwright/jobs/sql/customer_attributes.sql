WITH {{snapshot_staging}}
SELECT customer_id, full_name, username, email, phone, full_address, geolocation, load_ts, data_hash
FROM described_users
