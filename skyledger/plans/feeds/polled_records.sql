-- The records of usable polls, and whether v_speed was written as an integer.
SELECT snapshot_id, CAST(place - 1 AS INT) AS record_no,
  unnest(json_transform(record, '{
    "hex": "VARCHAR", "reg_number": "VARCHAR", "flag": "VARCHAR", "lat": "DOUBLE", "lng": "DOUBLE",
    "alt": "DOUBLE", "dir": "DOUBLE", "speed": "INTEGER", "v_speed": "DOUBLE",
    "flight_number": "VARCHAR", "flight_icao": "VARCHAR", "flight_iata": "VARCHAR",
    "dep_icao": "VARCHAR", "dep_iata": "VARCHAR", "arr_icao": "VARCHAR", "arr_iata": "VARCHAR",
    "airline_icao": "VARCHAR", "airline_iata": "VARCHAR", "aircraft_icao": "VARCHAR",
    "updated": "BIGINT", "status": "VARCHAR"}')),
  json_type(record, '/v_speed') IN ('BIGINT', 'UBIGINT') AS v_speed_is_integer
FROM (SELECT snapshot_id, generate_subscripts(response, 1) AS place, unnest(response) AS record FROM $polls)
WHERE json_type(record) = 'OBJECT'
