-- Common table expressions: the decoded loads as staged rows.
staged_products AS (
    SELECT *, rating.rate AS rating_rate, rating.count AS rating_count FROM product_snapshots
),
staged_users AS (
    SELECT *, name.firstname AS name_first, name.lastname AS name_last,
        address.number AS address_number, address.street AS address_street,
        address.city AS address_city, address.geolocation.lat AS address_geolocation_lat,
        address.geolocation.long AS address_geolocation_long
    FROM user_snapshots
),
staged_lines AS (SELECT *, created_at AS load_ts FROM ({{explode_cart_lines}})),
{{usable_records}}
