SELECT payload_id, load_ts, endpoint, status, json_array_length(document)::INT AS record_count,
    bool_and(status = 'ok') OVER (PARTITION BY load_ts) AS load_accepted
FROM ({{response_statuses}})
