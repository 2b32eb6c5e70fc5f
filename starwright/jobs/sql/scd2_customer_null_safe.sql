WITH {{snapshot_staging}}, sightings AS (FROM usable_customers)
SELECT row_number() OVER (ORDER BY start_date, customer_id) AS customer_sk, *
FROM ({{customer_versions}})
