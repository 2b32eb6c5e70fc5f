WITH days AS (SELECT DISTINCT cart_date AS date_id FROM fact_cart WHERE cart_date IS NOT NULL)
SELECT *, false AS is_new FROM dim_date
UNION ALL
SELECT *, true FROM ({{absent_days}})
