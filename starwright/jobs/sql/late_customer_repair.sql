WITH owners AS (
    SELECT id::VARCHAR AS cart_id, first(user_id ORDER BY load_ts, user_id)::VARCHAR AS customer_id
    FROM cart_snapshots
    WHERE user_id IS NOT NULL
    GROUP BY id
),
first_versions AS (
    SELECT customer_id, first(customer_sk ORDER BY start_date) AS first_sk
    FROM dim_customer
    GROUP BY ALL
)
SELECT cart_sk, cart_id, coalesce(h.customer_sk, first_sk) AS customer_sk,
    h.customer_sk IS NULL AND first_sk IS NOT NULL AS repaired
FROM fact_cart h
LEFT JOIN owners USING (cart_id)
LEFT JOIN first_versions USING (customer_id)
