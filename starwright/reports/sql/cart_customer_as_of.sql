SELECT cart_sk, cart_date, loaded.customer_id, h.customer_sk AS loaded_sk, v.customer_sk AS as_of_sk,
    coalesce(v.customer_sk <> h.customer_sk, false) AS rebound
FROM fact_cart h
LEFT JOIN dim_customer loaded ON loaded.customer_sk = h.customer_sk
LEFT JOIN dim_customer v ON v.customer_id = loaded.customer_id
    AND v.start_date < cart_date + 1 AND coalesce(v.end_date, 'infinity') >= cart_date + 1
QUALIFY row_number() OVER (PARTITION BY cart_sk ORDER BY v.start_date DESC) = 1
