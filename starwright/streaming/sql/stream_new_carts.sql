SELECT id AS cart_id, load_ts, user_id, len(products)::INT AS line_count,
    coalesce(list_sum([line.quantity FOR line IN products]), 0)::BIGINT AS units
FROM cart_snapshots
WHERE id IS NOT NULL AND len(products) > 0
    AND NOT EXISTS (FROM fact_cart h WHERE h.cart_id = id::VARCHAR)
QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY load_ts, user_id, line_count, units)
