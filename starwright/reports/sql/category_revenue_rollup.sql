SELECT ['month', 'year', NULL, 'category', NULL, NULL, NULL, 'all']
        [grouping(category_name, year, month) + 1] AS level,
    category_name, year, month, count(*) AS line_count, count(DISTINCT cart_sk) AS cart_count,
    coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(total), 0) AS revenue
FROM (
    SELECT i.*, category_name, year(cart_date)::INT AS year, month(cart_date)::INT AS month
    FROM fact_cart_item i
    LEFT JOIN fact_cart USING (cart_sk)
    LEFT JOIN dim_product USING (product_sk)
    LEFT JOIN dim_category USING (category_sk)
)
GROUP BY ROLLUP (category_name, year, month)
HAVING count(*) > 0
