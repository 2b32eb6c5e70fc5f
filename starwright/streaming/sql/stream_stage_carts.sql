SELECT payload_id, record_no, line_no,
    try_cast(record->>'id' AS BIGINT) AS cart_id,
    try_cast(record->>'userId' AS BIGINT) AS user_id,
    {{written_time}} AS date,
    try_cast(line->>'productId' AS BIGINT) AS product_id,
    try_cast(line->>'quantity' AS INT) AS quantity,
    load_ts AS created_at
FROM (SELECT *, record->>'date' AS date FROM ({{response_lines}}))
WHERE (cart_id IS NULL) = ((record->>'id') IS NULL)
    AND (user_id IS NULL) = ((record->>'userId') IS NULL)
    AND (product_id IS NULL) = ((line->>'productId') IS NULL)
    AND (quantity IS NULL) = ((line->>'quantity') IS NULL)
