-- Common table expressions: one product or customer per id and load, and the carts' totals.
usable_products AS (
    SELECT * REPLACE (try_cast(price::VARCHAR AS DECIMAL(18, 4)) AS price)
    FROM (SELECT DISTINCT * FROM staged_products WHERE id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY id, load_ts) = 1
),
described_users AS (
    SELECT *, id::VARCHAR AS customer_id,
        concat(name_first, ' ', name_last) AS full_name,
        concat(address_number, ', ', address_street, ', ', address_city, ', Atlanta, USA')
            AS full_address,
        concat(address_geolocation_lat, ', ', address_geolocation_long) AS geolocation,
        CASE WHEN (username || password || email || phone) IS NOT NULL THEN
            md5(concat_ws('|', full_name, username, password, email, phone, full_address, geolocation))
        END AS data_hash
    FROM staged_users
),
usable_customers AS (
    FROM (SELECT DISTINCT * FROM described_users WHERE id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY id, load_ts) = 1
),
totals AS (
    SELECT l.load_ts, l.cart_id, l.user_id, l.date AS cart_time,
        sum(l.quantity)::BIGINT AS total_items,
        sum(l.quantity * p.price::DECIMAL(28, 4))::DECIMAL(38, 4) AS total_value
    FROM staged_lines l
    JOIN usable_products p ON p.load_ts = l.load_ts AND p.id = l.product_id::VARCHAR
    GROUP BY ALL
)
