SELECT cart_month, category_sk,
    row_number() OVER (PARTITION BY cart_month, category_sk ORDER BY revenue DESC, product_sk)::INT
        AS sales_rank,
    product_sk, product_id, title, units, revenue
FROM (
    SELECT date_trunc('month', cart_date)::DATE AS cart_month, category_sk, product_sk, product_id,
        title, coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(total), 0) AS revenue
    FROM fact_cart_item JOIN fact_cart USING (cart_sk) JOIN dim_product USING (product_sk)
    WHERE cart_date IS NOT NULL AND category_sk IS NOT NULL
    GROUP BY ALL
)
QUALIFY sales_rank <= 10
