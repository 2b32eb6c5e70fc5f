WITH loads AS (SELECT load_ts FROM ({{snapshot_loads}}) UNION SELECT load_ts FROM load_notices),
slots AS (
    SELECT unnest(generate_series(min(load_ts), max(load_ts), INTERVAL 12 HOUR)) AS load_ts FROM loads
),
described AS (
    SELECT load_ts, load_ts IN (FROM slots) AS on_schedule,
        (SELECT min(noticed_at) FROM load_notices WHERE load_ts = t.load_ts AND NOT is_complete)
            AS began_at,
        (SELECT min(noticed_at) FROM load_notices WHERE load_ts = t.load_ts AND is_complete)
            AS completed_at,
        (SELECT count(*) FROM product_snapshots WHERE load_ts = t.load_ts) AS products,
        (SELECT count(*) FROM user_snapshots WHERE load_ts = t.load_ts) AS users,
        (SELECT count(*) FROM cart_snapshots WHERE load_ts = t.load_ts) AS carts,
        (SELECT count(*) FROM category_snapshots WHERE load_ts = t.load_ts) AS categories
    FROM (FROM loads UNION FROM slots) t
)
SELECT *,
    CASE WHEN load_ts NOT IN (FROM loads) THEN 'missed'
         WHEN completed_at IS NULL THEN 'incomplete'
         WHEN products + users + carts + categories = 0 THEN 'empty'
         WHEN completed_at > load_ts + INTERVAL 12 HOUR THEN 'late'
         ELSE 'ok'
    END AS status
FROM described
