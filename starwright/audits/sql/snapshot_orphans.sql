WITH mentioned (load_ts, entity, id) AS (
    SELECT load_ts, 'user', user_id::VARCHAR FROM cart_snapshots
    UNION ALL SELECT created_at, 'product', product_id::VARCHAR FROM ({{explode_cart_lines}})
),
sent (load_ts, entity, id) AS (
    SELECT load_ts, 'user', id::VARCHAR FROM user_snapshots
    UNION SELECT load_ts, 'product', id FROM product_snapshots
),
stored (entity, id) AS (
    SELECT 'user', customer_id FROM dim_customer UNION SELECT 'product', product_id FROM dim_product
)
SELECT load_ts, entity, id AS missing_id, mentions,
    EXISTS (FROM stored s WHERE s.entity = m.entity AND s.id = m.id) AS in_warehouse,
    (SELECT min(s.load_ts) FROM sent s
     WHERE s.entity = m.entity AND s.id = m.id AND s.load_ts > m.load_ts) AS arrives_at
FROM (
    SELECT load_ts, entity, id, count(*) AS mentions
    FROM mentioned ANTI JOIN sent USING (load_ts, entity, id)
    WHERE id IS NOT NULL
    GROUP BY ALL
) m
