SELECT id AS cart_id, user_id, time AS date, line_no, line.product_id, line.quantity,
    load_ts AS created_at
FROM (
    SELECT id, user_id, load_ts, {{written_time}} AS time,
        unnest(range(len(products)))::INT AS line_no, unnest(products) AS line
    FROM cart_snapshots
)
