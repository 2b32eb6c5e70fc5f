WITH RECURSIVE {{snapshot_staging}}, {{stored_warehouse}}, {{replayed_loads}}
FROM categories
