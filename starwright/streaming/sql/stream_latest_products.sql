SELECT id AS product_id, title, category, price,
    min(load_ts) OVER (PARTITION BY id) AS first_seen, load_ts AS last_seen
FROM product_snapshots
WHERE id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY id
    ORDER BY load_ts DESC, price DESC NULLS LAST, title DESC NULLS LAST, category DESC NULLS LAST)
