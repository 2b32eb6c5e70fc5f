-- What each of the loads in "outcomes" did to each warehouse table.
SELECT o.load_ts, t.table_name, if(o.accepted, 'applied', 'refused') AS status,
    coalesce(sum(e.inserted) FILTER (e.load_ts = o.load_ts), 0)::BIGINT AS inserted,
    coalesce(sum(e.updated) FILTER (e.load_ts = o.load_ts), 0)::BIGINT AS updated,
    (t.stored + coalesce(sum(e.inserted), 0))::BIGINT AS row_count
FROM outcomes o
CROSS JOIN (
    SELECT 'dim_category' AS table_name, count(*) AS stored FROM old_categories
    UNION ALL SELECT 'dim_customer', count(*) FROM old_customers
    UNION ALL SELECT 'dim_product', count(*) FROM old_products
    UNION ALL SELECT 'fact_cart', count(*) FROM old_headers
    UNION ALL SELECT 'fact_cart_item', count(*) FROM old_items
) t
LEFT JOIN effects e ON e.table_name = t.table_name AND e.load_ts <= o.load_ts
GROUP BY o.load_ts, o.accepted, t.table_name, t.stored
