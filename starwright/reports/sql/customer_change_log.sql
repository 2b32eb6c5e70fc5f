WITH versions AS (
    SELECT *, [full_name, username, password, email, phone, full_address, geolocation] AS state,
        lag(state) OVER (PARTITION BY customer_id ORDER BY start_date) AS previous
    FROM dim_customer
    WHERE customer_id IS NOT NULL
)
SELECT customer_id, start_date AS changed_at, attribute,
    if(attribute = 'password', NULL, was) AS old_value,
    if(attribute = 'password', NULL, became) AS new_value
FROM (
    SELECT customer_id, start_date, unnest(previous) AS was, unnest(state) AS became,
        unnest(['full_name', 'username', 'password', 'email', 'phone', 'full_address', 'geolocation'])
            AS attribute
    FROM versions
    WHERE previous IS NOT NULL
)
WHERE was IS DISTINCT FROM became
