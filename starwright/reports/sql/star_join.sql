SELECT cart_item_sk, quantity, i.price, total, cart_id, cart_date, customer_id, full_name,
    full_address, product_id, title, category_name, year, quarter, is_weekend
FROM fact_cart_item i
LEFT JOIN fact_cart USING (cart_sk)
LEFT JOIN dim_customer USING (customer_sk)
LEFT JOIN dim_product USING (product_sk)
LEFT JOIN dim_category USING (category_sk)
LEFT JOIN dim_date ON date_id = cart_date
