-- Each element of each cart's list of products.
SELECT payload_id, load_ts, record_no, record,
    unnest(range(len(lines)))::INT AS line_no, unnest(lines) AS line
FROM (
    SELECT *, json_extract(record, '$.products[*]') AS lines
    FROM ({{response_elements}})
    WHERE endpoint = 'carts'
)
