WITH catalog AS (
    SELECT p.product_sk, product_id, coalesce(sum(total), 0) AS revenue
    FROM dim_product p LEFT JOIN fact_cart_item USING (product_sk)
    GROUP BY ALL
),
ranked AS (
    SELECT *, sum(revenue) OVER (ORDER BY revenue DESC, product_sk) AS so_far,
        sum(revenue) OVER () AS whole
    FROM catalog
    WHERE revenue > 0
)
SELECT product_sk, product_id, revenue,
    so_far::VARCHAR::DOUBLE / whole::VARCHAR::DOUBLE AS cumulative_share,
    CASE WHEN (so_far - revenue) * 5 < whole * 4 THEN 'A'
         WHEN (so_far - revenue) * 20 < whole * 19 THEN 'B'
         ELSE 'C'
    END AS abc_class
FROM ranked
UNION ALL
SELECT *, NULL, 'none' FROM catalog WHERE revenue <= 0
