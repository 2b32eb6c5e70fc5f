WITH cells AS (
    SELECT 'dim_date' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_date)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_category', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_category)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_customer', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_customer)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_product', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_product)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'fact_cart', * FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_cart)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'fact_cart_item', * FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_cart_item)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(cells.table_name) AS row_count,
    count(cells.table_name) - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count
FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN (
    'dim_date', 'dim_category', 'dim_customer', 'dim_product', 'fact_cart', 'fact_cart_item')
GROUP BY ALL
