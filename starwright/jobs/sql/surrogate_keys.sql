SELECT (SELECT coalesce(max(cart_item_sk), 0) FROM fact_cart_item)
    + row_number() OVER (ORDER BY load_ts, cart_id, line_no, product_id, quantity) AS cart_item_sk, *
FROM (
    SELECT created_at AS load_ts, cart_id::VARCHAR AS cart_id, line_no, product_id, quantity
    FROM ({{explode_cart_lines}})
)
