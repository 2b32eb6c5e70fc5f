WITH {{snapshot_staging}}
SELECT id AS product_id, (row_number() OVER by_load)::INT AS version_no, title, category, price,
    load_ts AS valid_from, lead(load_ts) OVER by_load AS valid_to, valid_to IS NULL AS is_current
FROM (
    SELECT *, (title, category, price) AS state FROM usable_products
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY load_ts)
)
WINDOW by_load AS (PARTITION BY id ORDER BY load_ts)
