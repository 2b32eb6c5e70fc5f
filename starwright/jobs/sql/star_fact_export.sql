SELECT cart_item_sk, i.cart_sk, i.product_sk, customer_sk, category_sk,
    strftime(cart_date, '%Y%m%d')::INT AS date_sk,
    date_trunc('month', cart_date)::DATE AS cart_month, quantity, total AS line_total
FROM fact_cart_item i
LEFT JOIN fact_cart USING (cart_sk)
LEFT JOIN dim_product USING (product_sk)
