-- The null-safe history of the customer records in "sightings".
SELECT customer_id, full_name, username, password, email, phone, full_address, geolocation,
    load_ts AS start_date,
    lead(load_ts) OVER (PARTITION BY customer_id ORDER BY load_ts) AS end_date,
    end_date IS NULL AS is_current
FROM (
    SELECT *, [full_name, username, password, email, phone, full_address, geolocation] AS state
    FROM sightings
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY load_ts)
)
