WITH RECURSIVE baskets AS (
    SELECT DISTINCT cart_sk, product_sk FROM fact_cart_item
    WHERE cart_sk IS NOT NULL AND product_sk IS NOT NULL
),
held (cart_sk, items) AS (
    SELECT cart_sk, [product_sk] FROM baskets
    UNION ALL
    SELECT h.cart_sk, list_append(h.items, b.product_sk)
    FROM held h JOIN baskets b ON b.cart_sk = h.cart_sk AND b.product_sk > h.items[-1]
    QUALIFY count(*) OVER (PARTITION BY h.items, b.product_sk) >= 20
)
SELECT array_to_string(items, ',') AS itemset, len(items)::INT AS set_size, count(*) AS carts
FROM held
WHERE len(items) > 1
GROUP BY items
