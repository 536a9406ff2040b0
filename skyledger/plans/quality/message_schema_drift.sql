-- The top-level keys of readable messages, by JSON type.
SELECT e.key AS json_key,
  CASE WHEN e.type = 'VARCHAR' THEN 'string'
    WHEN e.type NOT IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN lower(e.type)
    WHEN CAST(e.value AS VARCHAR) SIMILAR TO '-?[0-9]+' THEN 'integer' ELSE 'decimal' END AS json_type,
  e.key IN ('position', 'hex', 'reg_number', 'flag', 'alt', 'dir', 'speed', 'v_speed', 'flight_number',
    'flight_icao', 'flight_iata', 'dep_icao', 'dep_iata', 'arr_icao', 'arr_iata', 'airline_icao',
    'airline_iata', 'aircraft_icao', 'status') AS declared,
  count(DISTINCT seq) AS messages, min(seq) AS first_seq, max(seq) AS last_seq
FROM (SELECT seq, doc FROM $parsed_messages WHERE doc IS NOT NULL) m, json_each(m.doc) e
GROUP BY ALL
