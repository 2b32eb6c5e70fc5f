WITH cells (entity, load_ts, field, cell) AS (
    SELECT 'product', load_ts,
        unnest(['id', 'title', 'price', 'description', 'category', 'image',
                'rating.rate', 'rating.count']),
        unnest([id, title, price::VARCHAR, description, category, image,
                rating.rate::VARCHAR, rating.count::VARCHAR])
    FROM product_snapshots
    UNION ALL
    SELECT 'user', load_ts,
        unnest(['id', 'email', 'username', 'password', 'phone', 'name.firstname', 'name.lastname',
                'address.city', 'address.street', 'address.number', 'address.zipcode',
                'address.geolocation.lat', 'address.geolocation.long']),
        unnest([id::VARCHAR, email, username, password, phone, name.firstname, name.lastname,
                address.city, address.street, address.number::VARCHAR, address.zipcode,
                address.geolocation.lat, address.geolocation.long])
    FROM user_snapshots
)
SELECT entity, load_ts, field, count(*) AS row_count, count(*) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    if(is_number, NULL, count(*) FILTER (trim(cell, ' ') = '')) AS blank_count,
    if(is_number, NULL, max(length(cell)))::INT AS max_length
FROM (
    SELECT *, field IN ('price', 'rating.rate', 'rating.count', 'address.number')
        OR (entity = 'user' AND field = 'id') AS is_number
    FROM cells
)
GROUP BY entity, load_ts, field, is_number
