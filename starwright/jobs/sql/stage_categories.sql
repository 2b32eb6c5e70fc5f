SELECT payload_id, record_no, record->>'$' AS category_name, load_ts AS created_at
FROM ({{response_elements}})
WHERE endpoint = 'categories'
