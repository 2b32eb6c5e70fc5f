SELECT product_sk, product_id, p.price AS current_price,
    min(i.price) AS min_price, max(i.price) AS max_price, count(DISTINCT i.price) AS price_count,
    sum(quantity)::BIGINT AS units, sum(quantity * i.price::DECIMAL(28, 4)) AS booked_value,
    sum(quantity * (p.price::DECIMAL(27, 4) - i.price)) AS variance
FROM fact_cart_item i JOIN dim_product p USING (product_sk)
WHERE quantity IS NOT NULL AND i.price IS NOT NULL
GROUP BY product_sk, product_id, p.price
