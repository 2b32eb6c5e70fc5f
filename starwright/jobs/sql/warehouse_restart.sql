WITH RECURSIVE {{snapshot_staging}}, {{stored_warehouse}}, {{replayed_loads}},
price_moves AS (
    SELECT load_ts, product_id,
        coalesce(price, 0) - coalesce(
            lag(price) OVER (PARTITION BY product_id ORDER BY load_ts NULLS FIRST), 0) AS amount
    FROM (FROM old_products UNION ALL BY NAME FROM product_writes)
),
entries (table_name, load_ts, rows, amount) AS (
    SELECT table_name, load_ts, inserted, NULL::DECIMAL(38, 4) FROM effects
    UNION ALL SELECT 'dim_product', load_ts, 0, amount FROM price_moves WHERE load_ts IS NOT NULL
    UNION ALL SELECT 'fact_cart', load_ts, 0, total_value FROM new_headers
    UNION ALL SELECT 'fact_cart_item', created_at, 0, total FROM new_items
    UNION ALL SELECT unnest(
        ['dim_category', 'dim_customer', 'dim_product', 'fact_cart', 'fact_cart_item']), NULL, 0, NULL
    UNION ALL SELECT 'dim_category', NULL, 1, NULL FROM old_categories
    UNION ALL SELECT 'dim_customer', NULL, 1, NULL FROM old_customers
    UNION ALL SELECT 'dim_product', NULL, 1, price FROM old_products
    UNION ALL SELECT 'fact_cart', NULL, 1, total_value FROM old_headers
    UNION ALL SELECT 'fact_cart_item', NULL, 1, total FROM old_items
)
SELECT phase, table_name, sum(rows)::BIGINT AS row_count, sum(amount)::DECIMAL(38, 4) AS amount
FROM (SELECT *, unnest(['stopped', 'resumed', 'rerun']) AS phase FROM entries)
WHERE phase <> 'stopped' OR load_ts IS NULL OR load_ts < greatest(
    (SELECT max(load_ts) FROM product_snapshots),
    (SELECT max(load_ts) FROM user_snapshots),
    (SELECT max(load_ts) FROM cart_snapshots))
GROUP BY ALL
