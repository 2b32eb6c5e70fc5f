SELECT date_id AS as_of, customer_id, customer_sk, full_name, email, full_address
FROM dim_date
JOIN dim_customer ON start_date <= date_id AND coalesce(end_date, 'infinity') > date_id
WHERE day = 1 AND customer_id IS NOT NULL
QUALIFY start_date = max(start_date) OVER (PARTITION BY date_id, customer_id)
