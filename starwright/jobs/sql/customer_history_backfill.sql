WITH {{snapshot_staging}},
first_build AS (
    WITH sightings AS (
        FROM usable_customers
        WHERE load_ts IS DISTINCT FROM
            (SELECT DISTINCT load_ts FROM user_snapshots ORDER BY load_ts LIMIT 1 OFFSET 1)
    )
    SELECT row_number() OVER (ORDER BY start_date, customer_id) AS customer_sk, *
    FROM ({{customer_versions}})
),
complete AS (
    WITH sightings AS (FROM usable_customers)
    SELECT *, (SELECT min(customer_sk) FROM first_build b
               WHERE b.customer_id = v.customer_id AND b.start_date >= v.start_date
                   AND b.start_date < coalesce(v.end_date, 'infinity')) AS inherited_sk
    FROM ({{customer_versions}}) v
)
SELECT coalesce(inherited_sk, (SELECT count(*) FROM first_build)
        + row_number() OVER (ORDER BY inherited_sk NULLS FIRST, start_date, customer_id))
        AS customer_sk,
    customer_id, start_date, v.end_date, v.is_current, v.full_name, v.email, v.phone, v.full_address,
    CASE WHEN b.customer_sk IS NULL THEN 'added'
         WHEN b.end_date IS DISTINCT FROM v.end_date THEN 'shortened'
         ELSE 'kept'
    END AS change
FROM complete v LEFT JOIN first_build b USING (customer_id, start_date)
