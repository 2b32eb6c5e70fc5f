SELECT id, email, username, password, phone,
    name.firstname AS name_firstname, name.lastname AS name_lastname,
    address.city AS address_city, address.street AS address_street,
    address.number AS address_number, address.zipcode AS address_zipcode,
    address.geolocation.lat AS address_geolocation_lat,
    address.geolocation.long AS address_geolocation_long, load_ts
FROM user_snapshots
