SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY carts) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS spend_score
FROM (
    SELECT customer_id, (DATE '2024-03-01' - max(cart_date))::INT AS recency_days,
        count(*) AS carts, coalesce(sum(total_value), 0) AS spend
    FROM fact_cart JOIN dim_customer USING (customer_sk)
    WHERE cart_date < DATE '2024-03-01' AND customer_id IS NOT NULL
    GROUP BY customer_id
)
