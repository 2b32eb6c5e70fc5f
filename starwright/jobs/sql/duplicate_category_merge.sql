WITH survivors AS (
    SELECT category_sk AS old_sk,
        if(category_name IS NULL, NULL,
           min(category_sk) OVER (PARTITION BY lower(trim(category_name, ' ')))) AS new_sk
    FROM dim_category
)
SELECT product_sk, product_id, if(old_sk IS NULL, p.category_sk, new_sk) AS category_sk,
    category_name, old_sk IS DISTINCT FROM new_sk AS moved
FROM dim_product p
LEFT JOIN survivors ON old_sk = p.category_sk
LEFT JOIN dim_category c ON c.category_sk = new_sk
