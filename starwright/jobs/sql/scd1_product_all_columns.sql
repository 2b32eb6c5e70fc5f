WITH RECURSIVE {{snapshot_staging}}, {{stored_warehouse}}, {{replayed_loads}},
changes AS (
    SELECT product_id, load_ts,
        (title, price, description, image_url, rating_rate, rating_count, category_sk) AS state
    FROM (FROM old_products UNION ALL BY NAME FROM product_records)
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY product_id ORDER BY load_ts NULLS FIRST)
),
writes AS (
    SELECT *, min(load_ts) OVER (PARTITION BY product_id) AS first_write
    FROM product_records SEMI JOIN changes USING (product_id, load_ts)
    QUALIFY load_ts = max(load_ts) OVER (PARTITION BY product_id)
)
SELECT * EXCLUDE (data_hash) FROM ({{overwritten_products}})
