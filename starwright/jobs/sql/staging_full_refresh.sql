WITH {{response_staging}},
staged (table_name, created_at) AS (
    SELECT 'stg_products', created_at FROM staged_products
    UNION ALL SELECT 'stg_users', created_at FROM staged_users
    UNION ALL SELECT 'stg_carts', created_at FROM staged_lines
    UNION ALL SELECT 'stg_categories', created_at FROM ({{stage_categories}})
),
states AS (
    SELECT *, unnest(['stg_products', 'stg_users', 'stg_carts', 'stg_categories']) AS table_name,
        max(load_ts) FILTER (accepted) OVER (ORDER BY load_ts) AS last_accepted
    FROM outcomes
)
SELECT load_ts, s.table_name, accepted, count(created_at) AS row_count, max(created_at) AS created_at
FROM states s
LEFT JOIN staged r ON r.table_name = s.table_name AND r.created_at = s.last_accepted
GROUP BY ALL
