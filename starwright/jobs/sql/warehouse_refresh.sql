WITH RECURSIVE {{response_staging}}, {{stored_warehouse}}, {{replayed_loads}},
writes AS (FROM last_writes),
headers AS (
    SELECT cart_id, cart_date, total_value, customer_id, start_date AS customer_start
    FROM old_headers LEFT JOIN old_customers USING (customer_sk)
    UNION ALL
    SELECT cart_id, cart_date, total_value, customer_id, customer_start FROM new_headers
)
SELECT i.created_at, i.cart_id, i.line_no, i.product_id, i.quantity, i.price, i.total,
    h.cart_date, h.total_value, h.customer_id, h.customer_start, p.title, p.category_name
FROM new_items i
LEFT JOIN headers h ON h.cart_id = if(i.has_header, i.cart_id, NULL)
LEFT JOIN ({{overwritten_products}}) p ON p.product_id = if(i.has_product, i.product_id, NULL)
