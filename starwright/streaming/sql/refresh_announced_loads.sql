WITH announced AS (SELECT load_ts, bool_or(is_complete) AS is_complete FROM load_notices GROUP BY ALL),
ready AS (SELECT load_ts FROM announced QUALIFY bool_and(is_complete) OVER (ORDER BY load_ts)),
product_snapshots AS (FROM main.product_snapshots SEMI JOIN ready USING (load_ts)),
user_snapshots AS (FROM main.user_snapshots SEMI JOIN ready USING (load_ts)),
cart_snapshots AS (FROM main.cart_snapshots SEMI JOIN ready USING (load_ts)),
category_snapshots AS (FROM main.category_snapshots SEMI JOIN ready USING (load_ts))
FROM (
    WITH RECURSIVE {{snapshot_staging}}, {{stored_warehouse}}, {{replayed_loads}},
    outcomes AS ({{snapshot_loads}})
    {{warehouse_run_log}}
)
