-- Common table expressions: what the staged loads add, taking each member's records in turn.
new_categories AS (
    SELECT min(trim(category, ' ')) AS category_name, load_ts AS created_at
    FROM staged_products
    WHERE category IS NOT NULL AND NOT EXISTS (
        FROM old_categories o WHERE lower(trim(o.category_name, ' ')) = lower(trim(category, ' ')))
    GROUP BY lower(trim(category, ' ')), load_ts
    QUALIFY load_ts = min(load_ts) OVER (PARTITION BY lower(trim(category, ' ')))
),
categories AS (
    SELECT *, false AS is_new FROM old_categories
    UNION ALL
    SELECT (SELECT coalesce(max(category_sk), 0) FROM old_categories)
        + row_number() OVER (ORDER BY created_at, category_name), *, true
    FROM new_categories
),
product_records AS (
    SELECT id AS product_id, title, price, description, image AS image_url, rating_rate,
        rating_count::DECIMAL(18, 0) AS rating_count, load_ts,
        (SELECT min(category_sk) FROM categories c
         WHERE lower(trim(c.category_name, ' ')) = lower(trim(p.category, ' '))) AS category_sk,
        md5(title || '|' || category || '|' || rtrim(rtrim(price::VARCHAR, '0'), '.')) AS data_hash,
        row_number() OVER (PARTITION BY id ORDER BY load_ts) AS turn
    FROM usable_products p
    WHERE category IS NOT NULL
),
product_writes AS (
    SELECT r.*, r.turn = 1 AND o.product_sk IS NULL AS is_new
    FROM product_records r
    LEFT JOIN product_records earlier ON earlier.product_id = r.product_id AND earlier.turn = r.turn - 1
    LEFT JOIN old_products o ON o.product_id = r.product_id
    WHERE is_new OR r.data_hash IS DISTINCT FROM if(r.turn = 1, o.data_hash, earlier.data_hash)
),
old_current AS (
    FROM old_customers WHERE is_current
    QUALIFY customer_sk = max(customer_sk) OVER (PARTITION BY customer_id)
),
customer_records AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY load_ts) AS turn FROM usable_customers
),
customer_turns (customer_id, turn, current_start, current_hash) AS (
    SELECT r.customer_id, 0::BIGINT, o.start_date, o.data_hash
    FROM customer_records r LEFT JOIN old_current o USING (customer_id)
    WHERE r.turn = 1
    UNION ALL
    SELECT r.customer_id, r.turn,
        if(current_start IS NULL OR current_hash <> r.data_hash, r.load_ts, current_start),
        if(current_start IS NULL OR current_hash <> r.data_hash, r.data_hash, current_hash)
    FROM customer_turns t
    JOIN customer_records r ON r.customer_id = t.customer_id AND r.turn = t.turn + 1
),
opened AS (
    SELECT (SELECT coalesce(max(customer_sk), 0) FROM old_customers)
            + row_number() OVER (ORDER BY r.load_ts, r.customer_id) AS customer_sk,
        r.customer_id, full_name, username, password, email, phone, full_address, geolocation,
        r.load_ts AS start_date,
        lead(r.load_ts) OVER (PARTITION BY r.customer_id ORDER BY r.load_ts) AS end_date,
        end_date IS NULL AS is_current, data_hash, t.current_start AS previous_start
    FROM customer_records r
    JOIN customer_turns t ON t.customer_id = r.customer_id AND t.turn = r.turn - 1
    WHERE t.current_start IS NULL OR t.current_hash <> r.data_hash
),
first_totals AS (
    FROM totals
    WHERE cart_id IS NOT NULL
        AND NOT EXISTS (FROM old_headers o WHERE o.cart_id = totals.cart_id::VARCHAR)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY cart_id ORDER BY load_ts, cart_time::DATE, user_id, total_value, total_items)
),
new_headers AS (
    SELECT (SELECT coalesce(max(cart_sk), 0) FROM old_headers)
            + row_number() OVER (ORDER BY t.load_ts, t.cart_id::VARCHAR) AS cart_sk,
        t.cart_id::VARCHAR AS cart_id, coalesce(n.customer_id, o.customer_id) AS customer_id,
        coalesce(n.start_date, o.start_date) AS customer_start, cart_time::DATE AS cart_date,
        try_cast(total_items AS INT) AS total_items, total_value, t.load_ts
    FROM first_totals t
    LEFT JOIN old_current o ON o.customer_id = t.user_id::VARCHAR
    LEFT JOIN opened n ON n.customer_id = t.user_id::VARCHAR
        AND n.start_date <= t.load_ts AND t.load_ts < coalesce(n.end_date, 'infinity')
),
new_items AS (
    SELECT l.load_ts AS created_at, l.cart_id::VARCHAR AS cart_id, l.line_no,
        l.product_id::VARCHAR AS product_id,
        coalesce(oh.cart_sk, nh.cart_sk) IS NOT NULL AS has_header,
        coalesce(op.product_id, w.product_id) IS NOT NULL AS has_product,
        l.quantity, if(w.product_id IS NULL, op.price, w.price) AS price,
        (l.quantity * if(w.product_id IS NULL, op.price, w.price)::DECIMAL(28, 4))::DECIMAL(38, 4)
            AS total
    FROM staged_lines l
    LEFT JOIN old_headers oh ON oh.cart_id = l.cart_id::VARCHAR
    LEFT JOIN new_headers nh ON nh.cart_id = l.cart_id::VARCHAR AND nh.load_ts <= l.load_ts
    LEFT JOIN old_products op ON op.product_id = l.product_id::VARCHAR
    ASOF LEFT JOIN product_writes w ON w.product_id = l.product_id::VARCHAR AND l.load_ts >= w.load_ts
),
last_writes AS (
    SELECT *, min(load_ts) OVER (PARTITION BY product_id) AS first_write FROM product_writes
    QUALIFY load_ts = max(load_ts) OVER (PARTITION BY product_id)
),
effects (table_name, load_ts, inserted, updated) AS (
    SELECT 'dim_category', created_at, 1, 0 FROM new_categories
    UNION ALL SELECT 'dim_customer', start_date, 1, (previous_start IS NOT NULL)::INT FROM opened
    UNION ALL SELECT 'dim_product', load_ts, is_new::INT, (NOT is_new)::INT FROM product_writes
    UNION ALL SELECT 'fact_cart', load_ts, 1, 0 FROM new_headers
    UNION ALL SELECT 'fact_cart_item', created_at, 1, 0 FROM new_items
)
