SELECT payload_id, record_no, load_ts, record->>'id' AS cart_id,
    CASE coalesce(json_type(record, '$.products'), 'NULL')
        WHEN 'NULL' THEN 'missing' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'OBJECT' THEN 'object' ELSE 'number'
    END AS found
FROM ({{response_elements}})
WHERE endpoint = 'carts' AND json_type(record) = 'OBJECT'
    AND json_type(record, '$.products') IS DISTINCT FROM 'ARRAY'
