-- Common table expressions: the accepted loads of responses as staged rows.
outcomes AS (
    SELECT load_ts, bool_and(status = 'ok') AS accepted FROM ({{response_statuses}}) GROUP BY ALL
),
staged_products AS (
    FROM ({{stage_products}}) JOIN outcomes ON accepted AND load_ts = created_at
),
staged_users AS (FROM ({{stage_users}}) JOIN outcomes ON accepted AND load_ts = created_at),
staged_lines AS (FROM ({{stage_carts}}) JOIN outcomes ON accepted AND load_ts = created_at),
{{usable_records}}
