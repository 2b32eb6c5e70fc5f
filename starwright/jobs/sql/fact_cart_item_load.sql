WITH RECURSIVE {{snapshot_staging}}, {{stored_warehouse}}, {{replayed_loads}}
SELECT (SELECT coalesce(max(cart_item_sk), 0) FROM old_items)
    + row_number() OVER (ORDER BY created_at, cart_id, line_no, product_id::BIGINT, quantity)
    AS cart_item_sk, *
FROM new_items
