SELECT customer_sk, customer_id, start_date, new_end AS end_date, new_flag AS is_current,
    new_end IS DISTINCT FROM v.end_date OR new_flag <> v.is_current AS repaired
FROM (
    SELECT *,
        if(customer_id IS NULL, end_date,
           lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date)) AS new_end,
        if(customer_id IS NULL, is_current, new_end IS NULL) AS new_flag
    FROM dim_customer
) v
