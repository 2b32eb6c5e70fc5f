SELECT year, quarter, is_weekend, count(DISTINCT date_id) AS days, count(cart_sk) AS carts,
    count(DISTINCT customer_id) AS customers, coalesce(sum(total_value), 0) AS revenue,
    carts / days AS carts_per_day,
    sum(total_value)::VARCHAR::DOUBLE / count(total_value) AS avg_cart_value
FROM dim_date
LEFT JOIN fact_cart ON cart_date = date_id
LEFT JOIN dim_customer USING (customer_sk)
GROUP BY year, quarter, is_weekend
