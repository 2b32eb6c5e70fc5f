WITH used AS (
    SELECT load_ts, lower(trim(category, ' ')) AS category_key,
        count(DISTINCT id) AS products, count(DISTINCT category) AS spellings
    FROM product_snapshots
    GROUP BY ALL
),
listing AS (
    SELECT DISTINCT load_ts, lower(trim(category_name, ' ')) AS category_key, true AS is_listed
    FROM category_snapshots
)
SELECT load_ts, category_key, is_listed IS NOT NULL AS listed,
    coalesce(products, 0) AS products, coalesce(spellings, 0) AS spellings,
    EXISTS (FROM dim_category WHERE lower(trim(category_name, ' ')) = category_key) AS in_warehouse
FROM used FULL JOIN listing USING (load_ts, category_key)
WHERE category_key IS NOT NULL
