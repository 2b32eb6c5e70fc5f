WITH RECURSIVE {{snapshot_staging}}, {{stored_warehouse}}, {{replayed_loads}},
usable_carts AS (
    FROM (SELECT DISTINCT * FROM cart_snapshots WHERE id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY id, load_ts) = 1
),
sent (entity, record_id, source_ts, names, texts) AS (
    SELECT 'customer', customer_id, load_ts,
        ['full_name', 'username', 'email', 'phone', 'full_address', 'geolocation'],
        [full_name, username, email, phone, full_address, geolocation]
    FROM usable_customers
    UNION ALL SELECT 'product', id, load_ts,
        ['title', 'price', 'description', 'image_url', 'rating_rate', 'rating_count'],
        [title, price::VARCHAR, description, image, rating_rate::VARCHAR, rating_count::VARCHAR]
    FROM usable_products
    UNION ALL SELECT 'cart', id::VARCHAR, load_ts, ['customer_id', 'cart_date'],
        [user_id::VARCHAR, ({{written_time}})::DATE::VARCHAR]
    FROM usable_carts
),
written (entity, record_id, written_at, texts) AS (
    SELECT 'customer', customer_id, opened_at,
        [full_name, username, email, phone, full_address, geolocation]
    FROM (FROM old_current UNION ALL BY NAME SELECT *, start_date AS opened_at FROM opened)
    UNION ALL SELECT 'product', product_id, load_ts,
        [title, price::VARCHAR, description, image_url, rating_rate::VARCHAR, rating_count::VARCHAR]
    FROM (FROM old_products UNION ALL BY NAME FROM product_writes)
    UNION ALL SELECT 'cart', cart_id, NULL, [customer_id, cart_date::VARCHAR]
    FROM old_headers LEFT JOIN old_customers USING (customer_sk)
    UNION ALL SELECT 'cart', cart_id, load_ts, [customer_id, cart_date::VARCHAR] FROM new_headers
)
SELECT entity, record_id, source_ts, if(w.texts IS NULL, 'missing', 'stale') AS issue,
    if(w.texts IS NULL, NULL, array_to_string(
        [names[i] FOR i IN range(1, len(names) + 1) IF s.texts[i] IS DISTINCT FROM w.texts[i]], ','
    )) AS stale_fields
FROM (FROM sent QUALIFY source_ts = max(source_ts) OVER (PARTITION BY entity, record_id)) s
LEFT JOIN (
    FROM written
    QUALIFY row_number() OVER (PARTITION BY entity, record_id ORDER BY written_at DESC) = 1
) w USING (entity, record_id)
WHERE s.texts IS DISTINCT FROM w.texts
