WITH days AS (
    SELECT unnest(generate_series(DATE '2019-03-01', DATE '2029-03-01', INTERVAL 1 DAY))::DATE
        AS date_id
)
SELECT *, false AS is_new FROM dim_date
UNION ALL
SELECT *, true FROM ({{absent_days}})
