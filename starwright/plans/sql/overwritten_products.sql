-- The product dimension once the rows of "writes" have been inserted or have overwritten theirs.
SELECT product_sk, product_id, title, price, description, image_url, rating_rate, rating_count,
    category_name, data_hash, p.created_at, updated_at
FROM (
    FROM old_products ANTI JOIN writes USING (product_id)
    UNION ALL BY NAME
    SELECT w.*, coalesce(o.created_at, w.first_write) AS created_at, w.load_ts AS updated_at,
        coalesce(o.product_sk, (SELECT coalesce(max(product_sk), 0) FROM old_products)
            + row_number() OVER (ORDER BY o.product_sk NULLS FIRST, w.first_write, w.product_id))
            AS product_sk
    FROM writes w LEFT JOIN old_products o ON o.product_id = w.product_id
) p
LEFT JOIN categories USING (category_sk)
WHERE product_id IS NOT NULL
