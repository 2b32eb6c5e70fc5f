FROM (
    SELECT 'dim_product' AS table_name, 'category_sk' AS column_name,
        product_sk AS row_sk, category_sk AS missing_sk
    FROM dim_product ANTI JOIN dim_category USING (category_sk)
    UNION ALL SELECT 'fact_cart', 'customer_sk', cart_sk, customer_sk
    FROM fact_cart ANTI JOIN dim_customer USING (customer_sk)
    UNION ALL SELECT 'fact_cart_item', 'cart_sk', cart_item_sk, cart_sk
    FROM fact_cart_item ANTI JOIN fact_cart USING (cart_sk)
    UNION ALL SELECT 'fact_cart_item', 'product_sk', cart_item_sk, product_sk
    FROM fact_cart_item ANTI JOIN dim_product USING (product_sk)
)
WHERE missing_sk IS NOT NULL
