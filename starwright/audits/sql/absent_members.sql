WITH members (entity, member_id) AS (
    SELECT 'customer', customer_id FROM dim_customer WHERE is_current
    UNION SELECT 'product', product_id FROM dim_product
),
sent (entity, member_id, load_ts) AS (
    SELECT 'customer', id::VARCHAR, load_ts FROM user_snapshots
    UNION SELECT 'product', id, load_ts FROM product_snapshots
),
seen AS (
    SELECT entity, member_id, max(load_ts) AS last_seen
    FROM members LEFT JOIN sent USING (entity, member_id)
    WHERE member_id IS NOT NULL
    GROUP BY ALL
)
SELECT entity, member_id, last_seen, count(*)::INT AS loads_missed
FROM seen JOIN (SELECT DISTINCT entity, load_ts FROM sent) USING (entity)
WHERE last_seen IS NULL OR load_ts > last_seen
GROUP BY ALL
