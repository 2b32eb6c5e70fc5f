SELECT try_cast(record->>'id' AS BIGINT) AS id, record->>'email' AS email,
    record->>'username' AS username, record->>'password' AS password,
    record->>'$.name.firstname' AS name_first, record->>'$.name.lastname' AS name_last,
    record->>'$.address.city' AS address_city, record->>'$.address.street' AS address_street,
    try_cast(record->>'$.address.number' AS INT) AS address_number,
    record->>'$.address.zipcode' AS address_zipcode,
    record->>'$.address.geolocation.lat' AS address_geolocation_lat,
    record->>'$.address.geolocation.long' AS address_geolocation_long,
    record->>'phone' AS phone, load_ts AS created_at
FROM ({{response_elements}})
WHERE endpoint = 'users' AND json_type(record) = 'OBJECT'
    AND (id IS NULL) = ((record->>'id') IS NULL)
    AND (address_number IS NULL) = ((record->>'$.address.number') IS NULL)
