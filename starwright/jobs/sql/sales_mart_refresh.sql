SELECT cart_date, category_sk, count(*) AS line_count, count(DISTINCT cart_sk) AS cart_count,
    coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(total), 0) AS revenue
FROM ({{fact_item_dedup}})
JOIN fact_cart USING (cart_sk)
LEFT JOIN dim_product USING (product_sk)
WHERE cart_date IS NOT NULL
GROUP BY ALL
