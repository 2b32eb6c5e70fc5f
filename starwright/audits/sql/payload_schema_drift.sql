WITH RECURSIVE nodes (load_ts, endpoint, path, value, is_key) AS (
    SELECT load_ts, endpoint, NULL::VARCHAR, record, false FROM ({{response_elements}})
    UNION ALL
    SELECT load_ts, endpoint,
        if(is_object, concat_ws('.', path, key), path || '[]'), child, is_object
    FROM (
        SELECT load_ts, endpoint, path, json_type(value) = 'OBJECT' AS is_object,
            unnest(json_keys(value)) AS key,
            unnest(if(is_object, json_extract(value, '$.*'), json_extract(value, '$[*]'))) AS child
        FROM nodes
        WHERE json_type(value) = 'OBJECT' OR (is_key AND json_type(value) = 'ARRAY')
    )
),
counted AS (
    SELECT load_ts, endpoint, path,
        CASE coalesce(json_type(value), 'NULL')
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number'
        END AS kind,
        count(*) AS occurrences
    FROM nodes
    WHERE is_key
    GROUP BY ALL
)
SELECT *, min(load_ts) OVER (PARTITION BY endpoint, path, kind) AS first_seen FROM counted
