SELECT cart_id, user_id, date, line_no, product_id, quantity, created_at
FROM ({{stream_stage_carts}})
