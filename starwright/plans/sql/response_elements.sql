-- Each element of each response that is a JSON array.
SELECT payload_id, load_ts, endpoint,
    unnest(range(len(elements)))::INT AS record_no, unnest(elements) AS record
FROM (SELECT *, json_extract(document, '$[*]') AS elements FROM ({{response_statuses}}))
