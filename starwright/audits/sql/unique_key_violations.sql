WITH figures (table_name, rule, rows_checked, filled, keys) AS (
    SELECT 'dim_date', 'primary', count(*), count(date_id), histogram(date_id::VARCHAR) FROM dim_date
    UNION ALL SELECT 'dim_category', 'primary', count(*), count(category_sk),
        histogram(category_sk::VARCHAR) FROM dim_category
    UNION ALL SELECT 'dim_customer', 'primary', count(*), count(customer_sk),
        histogram(customer_sk::VARCHAR) FROM dim_customer
    UNION ALL SELECT 'dim_product', 'primary', count(*), count(product_sk),
        histogram(product_sk::VARCHAR) FROM dim_product
    UNION ALL SELECT 'fact_cart', 'primary', count(*), count(cart_sk),
        histogram(cart_sk::VARCHAR) FROM fact_cart
    UNION ALL SELECT 'fact_cart_item', 'primary', count(*), count(cart_item_sk),
        histogram(cart_item_sk::VARCHAR) FROM fact_cart_item
    UNION ALL SELECT 'dim_category', 'unique', count(*), count(category_name),
        histogram(category_name) FROM dim_category
    UNION ALL SELECT 'dim_customer', 'unique', count(*), count(customer_id),
        histogram(start_date || '/' || customer_id) FROM dim_customer
    UNION ALL SELECT 'dim_product', 'unique', count(*), count(product_id),
        histogram(product_id) FROM dim_product
    UNION ALL SELECT 'fact_cart', 'unique', count(*), count(cart_id),
        histogram(cart_id) FROM fact_cart
    UNION ALL SELECT 'dim_customer', 'one_current', count(*), count(customer_id),
        histogram(customer_id) FROM dim_customer WHERE is_current
    UNION ALL SELECT 'dim_category', 'folded_name', count(*), count(category_name),
        histogram(lower(trim(category_name, ' '))) FROM dim_category
)
SELECT table_name, rule, rows_checked, rows_checked - filled AS null_keys,
    coalesce(len([n FOR n IN map_values(keys) IF n > 1]), 0) AS repeated_keys,
    (filled - coalesce(cardinality(keys), 0))::BIGINT AS surplus_rows,
    repeated_keys = 0 AND (rule <> 'primary' OR null_keys = 0) AS passed
FROM figures
