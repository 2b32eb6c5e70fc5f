-- Each response with its status and, if it is one JSON array, that array.
SELECT *, CASE WHEN status = 'ok' THEN body::JSON END AS document
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(body, '[ \t\r\n]*') THEN 'blank'
             WHEN NOT json_valid(body) THEN 'not_json'
             WHEN regexp_matches(body, '^[ \t\r\n]*\[') THEN 'ok'
             ELSE 'not_array'
        END AS status
    FROM api_payloads
)
