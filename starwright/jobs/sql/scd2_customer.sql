WITH RECURSIVE {{snapshot_staging}}, {{stored_warehouse}}, {{replayed_loads}}
SELECT o.* REPLACE (
    coalesce(n.start_date, o.end_date) AS end_date,
    o.is_current AND n.start_date IS NULL AS is_current)
FROM old_customers o
LEFT JOIN opened n ON n.customer_id = o.customer_id AND n.previous_start = o.start_date
WHERE o.customer_id IS NOT NULL
UNION ALL
SELECT * EXCLUDE (previous_start) FROM opened
