WITH carts AS (
    SELECT customer_id, cart_date, total_value,
        date_trunc('month', min(cart_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM fact_cart JOIN dim_customer USING (customer_sk)
    WHERE cart_date IS NOT NULL AND customer_id IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM carts GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, cart_date)::INT AS months_since,
    count(DISTINCT customer_id) AS active_customers, cohort_size,
    active_customers / cohort_size AS retention, coalesce(sum(total_value), 0) AS revenue
FROM carts JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
