WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_sk) AS carts
    FROM (
        SELECT DISTINCT cart_sk, product_sk FROM fact_cart_item
        WHERE cart_sk IS NOT NULL AND product_sk IS NOT NULL
    )
)
SELECT a.product_sk AS product_a, b.product_sk AS product_b, count(*) AS pair_carts,
    a.carts AS carts_a, b.carts AS carts_b,
    count(*)::DOUBLE * (SELECT count(DISTINCT cart_sk) FROM baskets) / (a.carts::DOUBLE * b.carts)
        AS lift
FROM baskets a JOIN baskets b ON a.cart_sk = b.cart_sk AND a.product_sk < b.product_sk
GROUP BY a.product_sk, b.product_sk, a.carts, b.carts
HAVING count(*) >= 5
