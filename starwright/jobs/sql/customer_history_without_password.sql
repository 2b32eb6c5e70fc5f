WITH linked AS (
    SELECT *, [full_name, username, email, phone, full_address, geolocation] AS state,
        lag(end_date) OVER by_start IS DISTINCT FROM start_date
            OR lag(state) OVER by_start IS DISTINCT FROM state AS starts_run
    FROM dim_customer
    WHERE customer_id IS NOT NULL
    WINDOW by_start AS (PARTITION BY customer_id ORDER BY start_date)
)
SELECT first(customer_sk ORDER BY start_date) AS customer_sk, customer_id,
    full_name, username, email, phone, full_address, geolocation, min(start_date) AS start_date,
    last(end_date ORDER BY start_date) AS end_date,
    last(is_current ORDER BY start_date) AS is_current, count(*)::INT AS versions
FROM (
    SELECT *, sum(starts_run::INT) OVER (PARTITION BY customer_id ORDER BY start_date) AS run
    FROM linked
)
GROUP BY customer_id, run, full_name, username, email, phone, full_address, geolocation
