WITH fields (endpoint, field, type) AS (
    VALUES ('products', 'price', 'double'), ('products', 'rating.rate', 'double'),
        ('products', 'rating.count', 'int'), ('users', 'id', 'bigint'),
        ('users', 'address.number', 'int'), ('carts', 'id', 'bigint'),
        ('carts', 'userId', 'bigint'), ('carts', 'date', 'time')
),
sent AS (
    SELECT payload_id, record_no, field, -1 AS line_no, endpoint,
        json_extract_string(record, '$.' || field) AS raw_value, type
    FROM ({{response_elements}}) JOIN fields USING (endpoint)
    UNION ALL
    SELECT payload_id, record_no, unnest(['products.productId', 'products.quantity']), line_no,
        'carts', unnest([line->>'productId', line->>'quantity']), unnest(['bigint', 'int'])
    FROM ({{response_lines}})
)
SELECT payload_id, record_no, field, line_no, endpoint, raw_value
FROM (SELECT *, raw_value AS date FROM sent)
WHERE raw_value IS NOT NULL AND CASE type
    WHEN 'double' THEN try_cast(raw_value AS DOUBLE) IS NULL
    WHEN 'int' THEN try_cast(raw_value AS INT) IS NULL
    WHEN 'bigint' THEN try_cast(raw_value AS BIGINT) IS NULL
    ELSE ({{written_time}}) IS NULL
END
