WITH compared AS (
    SELECT h.cart_sk, cart_id, total_items, total_value,
        count(cart_item_sk) AS line_count, count(DISTINCT created_at) AS loads,
        coalesce(sum(quantity), 0)::BIGINT AS line_items, coalesce(sum(total), 0) AS line_value,
        coalesce(sum(quantity) FILTER (is_first), 0) AS first_items,
        coalesce(sum(total) FILTER (is_first), 0) AS first_value
    FROM fact_cart h
    LEFT JOIN (
        SELECT *, created_at = min(created_at) OVER (PARTITION BY cart_sk) AS is_first
        FROM fact_cart_item
    ) USING (cart_sk)
    GROUP BY ALL
)
SELECT * EXCLUDE (first_items, first_value),
    CASE WHEN line_count = 0 THEN 'no_items'
         WHEN coalesce(total_items, 0) = first_items AND coalesce(total_value, 0) = first_value
             THEN 'reappended'
         ELSE 'mismatch'
    END AS status
FROM compared
WHERE line_count = 0 OR coalesce(total_items, 0) <> line_items OR coalesce(total_value, 0) <> line_value
