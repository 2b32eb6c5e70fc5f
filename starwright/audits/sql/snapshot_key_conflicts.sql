WITH groups (entity, load_ts, record_id, records, variants) AS (
    SELECT 'product', load_ts, id, count(*), count(DISTINCT r) FROM product_snapshots r GROUP BY ALL
    UNION ALL
    SELECT 'user', load_ts, id::VARCHAR, count(*), count(DISTINCT r) FROM user_snapshots r GROUP BY ALL
    UNION ALL
    SELECT 'cart', load_ts, id::VARCHAR, count(*), count(DISTINCT r) FROM cart_snapshots r GROUP BY ALL
)
SELECT *,
    CASE WHEN record_id IS NULL THEN 'null_id' WHEN variants = 1 THEN 'repeat' ELSE 'conflict' END
        AS kind
FROM groups
WHERE records > 1 OR record_id IS NULL
