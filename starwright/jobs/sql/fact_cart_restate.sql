WITH {{snapshot_staging}},
latest AS (
    FROM totals
    QUALIFY 1 = row_number() OVER (
        PARTITION BY cart_id
        ORDER BY load_ts DESC, cart_time::DATE, user_id, total_value, total_items)
)
SELECT h.cart_sk, h.cart_id, h.customer_sk,
    if(t.cart_id IS NULL, h.cart_date, t.cart_time::DATE) AS cart_date,
    if(t.cart_id IS NULL, h.total_items, try_cast(t.total_items AS INT)) AS total_items,
    if(t.cart_id IS NULL, h.total_value, t.total_value) AS total_value,
    t.cart_id IS NOT NULL AND (
        h.cart_date IS DISTINCT FROM t.cart_time::DATE
        OR h.total_items IS DISTINCT FROM try_cast(t.total_items AS INT)
        OR h.total_value IS DISTINCT FROM t.total_value) AS restated
FROM fact_cart h
LEFT JOIN latest t ON t.cart_id::VARCHAR = h.cart_id
