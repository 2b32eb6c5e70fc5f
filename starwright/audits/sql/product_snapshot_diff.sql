WITH pairs AS (
    SELECT load_ts AS later, lag(load_ts) OVER (ORDER BY load_ts) AS earlier
    FROM (SELECT DISTINCT load_ts FROM product_snapshots)
    QUALIFY earlier IS NOT NULL
),
records AS (
    SELECT *, count(*) OVER (PARTITION BY id, load_ts) AS variants
    FROM (SELECT DISTINCT * FROM product_snapshots WHERE id IS NOT NULL)
)
SELECT later AS load_ts, id AS product_id,
    CASE WHEN o.variants IS NULL THEN 'insert' WHEN n.variants IS NULL THEN 'delete' ELSE 'update' END
        AS change,
    if(change = 'update', concat_ws(',',
        if(o.category IS DISTINCT FROM n.category, 'category', NULL),
        if(o.description IS DISTINCT FROM n.description, 'description', NULL),
        if(o.image IS DISTINCT FROM n.image, 'image', NULL),
        if(o.price IS DISTINCT FROM n.price, 'price', NULL),
        if(o.rating.count IS DISTINCT FROM n.rating.count, 'rating.count', NULL),
        if(o.rating.rate IS DISTINCT FROM n.rating.rate, 'rating.rate', NULL),
        if(o.title IS DISTINCT FROM n.title, 'title', NULL)), NULL) AS changed_fields,
    o.price AS old_price, n.price AS new_price
FROM (FROM records JOIN pairs ON load_ts = earlier) o
FULL JOIN (FROM records JOIN pairs ON load_ts = later) n USING (later, id)
WHERE coalesce(o.variants, 1) = 1 AND coalesce(n.variants, 1) = 1
    AND changed_fields IS DISTINCT FROM ''
