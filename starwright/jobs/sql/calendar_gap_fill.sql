WITH days AS (
    SELECT unnest(generate_series(min(cart_date), max(cart_date), INTERVAL 1 DAY))::DATE AS date_id
    FROM fact_cart
)
{{absent_days}}
