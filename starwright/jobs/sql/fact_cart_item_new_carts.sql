WITH RECURSIVE {{snapshot_staging}}, {{stored_warehouse}}, {{replayed_loads}},
first_items AS (
    FROM new_items
    ANTI JOIN (FROM old_headers SEMI JOIN old_items USING (cart_sk)) USING (cart_id)
    WHERE cart_id IS NOT NULL
    QUALIFY created_at = min(created_at) OVER (PARTITION BY cart_id)
)
SELECT (SELECT coalesce(max(cart_item_sk), 0) FROM old_items)
    + row_number() OVER (ORDER BY created_at, cart_id, line_no, product_id::BIGINT, quantity)
    AS cart_item_sk, *
FROM first_items
