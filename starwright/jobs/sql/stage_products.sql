SELECT record->>'id' AS id, record->>'title' AS title,
    try_cast(record->>'price' AS DOUBLE) AS price,
    record->>'description' AS description, record->>'category' AS category,
    record->>'image' AS image,
    try_cast(record->>'$.rating.rate' AS DOUBLE) AS rating_rate,
    try_cast(record->>'$.rating.count' AS INT) AS rating_count,
    load_ts AS created_at
FROM ({{response_elements}})
WHERE endpoint = 'products' AND json_type(record) = 'OBJECT'
    AND (price IS NULL) = ((record->>'price') IS NULL)
    AND (rating_rate IS NULL) = ((record->>'$.rating.rate') IS NULL)
    AND (rating_count IS NULL) = ((record->>'$.rating.count') IS NULL)
