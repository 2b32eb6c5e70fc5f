WITH RECURSIVE {{snapshot_staging}}, {{stored_warehouse}}, {{replayed_loads}},
writes AS (FROM last_writes)
{{overwritten_products}}
