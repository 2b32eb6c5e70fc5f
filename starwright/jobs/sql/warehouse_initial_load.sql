WITH RECURSIVE {{snapshot_staging}},
old_categories AS (FROM dim_category LIMIT 0),
old_customers AS (FROM dim_customer LIMIT 0),
old_products AS (FROM dim_product LIMIT 0),
old_headers AS (FROM fact_cart LIMIT 0),
old_items AS (FROM fact_cart_item LIMIT 0),
{{replayed_loads}},
outcomes AS ({{snapshot_loads}}),
staged (table_name, load_ts) AS (
    SELECT 'stg_products', load_ts FROM staged_products
    UNION ALL SELECT 'stg_users', load_ts FROM staged_users
    UNION ALL SELECT 'stg_carts', load_ts FROM staged_lines
    UNION ALL SELECT 'stg_categories', load_ts FROM category_snapshots
)
SELECT * EXCLUDE (status) FROM ({{warehouse_run_log}})
UNION ALL
SELECT t.load_ts, t.table_name, count(s.load_ts), 0, count(s.load_ts)
FROM (
    SELECT load_ts, unnest(['stg_products', 'stg_users', 'stg_carts', 'stg_categories']) AS table_name
    FROM outcomes
) t
LEFT JOIN staged s ON s.table_name = t.table_name AND s.load_ts = t.load_ts
GROUP BY t.load_ts, t.table_name
