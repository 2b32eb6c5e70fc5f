WITH RECURSIVE {{snapshot_staging}}, {{stored_warehouse}}, {{replayed_loads}}
SELECT * EXCLUDE (load_ts) FROM new_headers
