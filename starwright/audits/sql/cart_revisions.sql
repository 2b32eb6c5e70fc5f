WITH records AS (
    FROM (SELECT DISTINCT * FROM cart_snapshots WHERE id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY id, load_ts) = 1
),
lines AS (
    SELECT id, load_ts, [line.product_id, line.quantity] AS line, count(*) AS copies
    FROM (SELECT id, load_ts, unnest(products) AS line FROM records)
    GROUP BY ALL
),
pairs AS (
    SELECT id, load_ts, lag(load_ts) OVER by_load AS previous_load_ts,
        user_id IS DISTINCT FROM lag(user_id) OVER by_load AS user_changed,
        coalesce(len(products), 0) AS size, coalesce(lag(len(products)) OVER by_load, 0) AS old_size
    FROM records
    WINDOW by_load AS (PARTITION BY id ORDER BY load_ts)
)
SELECT id AS cart_id, load_ts, previous_load_ts, user_changed,
    (size - shared)::INT AS lines_added, (old_size - shared)::INT AS lines_removed
FROM (
    SELECT *, (SELECT coalesce(sum(least(n.copies, o.copies)), 0)
               FROM lines n JOIN lines o USING (id, line)
               WHERE n.id = p.id AND n.load_ts = p.load_ts AND o.load_ts = p.previous_load_ts) AS shared
    FROM pairs p
)
WHERE previous_load_ts IS NOT NULL AND (user_changed OR lines_added > 0 OR lines_removed > 0)
