WITH RECURSIVE {{response_staging}}, {{stored_warehouse}}, {{replayed_loads}},
staged (endpoint, load_ts) AS (
    SELECT 'products', load_ts FROM staged_products
    UNION ALL SELECT 'users', load_ts FROM staged_users
    UNION ALL SELECT 'carts', load_ts FROM staged_lines
    UNION ALL SELECT endpoint, load_ts FROM ({{response_elements}}) WHERE endpoint = 'categories'
),
steps (step_no, step, made_from) AS (
    VALUES (1, 'validate', NULL), (2, 'stg_products', NULL), (3, 'stg_users', NULL),
        (4, 'stg_carts', NULL), (5, 'stg_categories', NULL), (6, 'dim_category', 'products'),
        (7, 'dim_customer', 'users'), (8, 'dim_product', 'products'), (9, 'fact_cart', 'carts'),
        (10, 'fact_cart_item', 'carts')
),
flows (step, load_ts, taken, given) AS (
    SELECT 'validate', load_ts, 1, (status = 'ok')::INT FROM ({{response_statuses}})
    UNION ALL SELECT 'stg_' || endpoint, load_ts, 1, 0 FROM ({{response_elements}})
    UNION ALL SELECT 'stg_' || endpoint, load_ts, 0, 1 FROM staged
    UNION ALL SELECT step, load_ts, 1, 0 FROM staged JOIN steps ON made_from = endpoint
    UNION ALL SELECT table_name, load_ts, 0, inserted + updated FROM effects
)
SELECT o.load_ts, s.step, step_no,
    CASE WHEN accepted THEN 'ok' WHEN step_no = 1 THEN 'failed' ELSE 'skipped' END AS status,
    coalesce(sum(taken), 0)::BIGINT AS rows_in, coalesce(sum(given), 0)::BIGINT AS rows_out,
    if(status = 'failed', (rows_in - rows_out) || ' response(s) are not JSON arrays', NULL) AS error
FROM outcomes o
CROSS JOIN steps s
LEFT JOIN flows f ON f.load_ts = o.load_ts AND f.step = s.step AND (accepted OR step_no = 1)
GROUP BY o.load_ts, s.step, step_no, accepted
