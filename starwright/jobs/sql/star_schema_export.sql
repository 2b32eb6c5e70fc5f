SELECT h.cart_sk, strftime(calendar_date, '%Y%m%d')::INT AS date_sk, calendar_date,
    day(calendar_date)::INT AS day, month(calendar_date)::INT AS month,
    year(calendar_date)::INT AS year, week(calendar_date)::INT AS week,
    h.customer_sk, customer_id, is_current, start_date::DATE AS valid_from,
    end_date::DATE AS valid_to, total_value AS cart_total, total_items,
    if(h.cart_sk IS NULL, NULL, (SELECT count(*) FROM fact_cart_item i WHERE i.cart_sk = h.cart_sk))
        AS line_count
FROM (
    SELECT date_id AS calendar_date FROM dim_date
    UNION SELECT cart_date FROM fact_cart WHERE cart_date IS NOT NULL
)
FULL JOIN fact_cart h ON cart_date = calendar_date
LEFT JOIN dim_customer c ON c.customer_sk = h.customer_sk
