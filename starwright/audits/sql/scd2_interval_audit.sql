WITH versions AS (
    SELECT *, lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date) AS next_start,
        bool_or(is_current) OVER (PARTITION BY customer_id) AS has_current
    FROM dim_customer
    WHERE customer_id IS NOT NULL
)
SELECT customer_sk, 'gap' AS issue, customer_id FROM versions WHERE end_date < next_start
UNION ALL SELECT customer_sk, 'overlap', customer_id FROM versions
    WHERE coalesce(end_date, 'infinity') > next_start
UNION ALL SELECT customer_sk, 'empty', customer_id FROM versions WHERE end_date <= start_date
UNION ALL SELECT customer_sk, 'flag_mismatch', customer_id FROM versions
    WHERE is_current = (end_date IS NOT NULL)
UNION ALL SELECT customer_sk, 'stale_current', customer_id FROM versions
    WHERE is_current AND next_start IS NOT NULL
UNION ALL SELECT customer_sk, 'no_current', customer_id FROM versions
    WHERE next_start IS NULL AND NOT has_current
