-- The served rows that the next airport file changes.
WITH flights AS (
  SELECT reg_number, seq, dep_iata, arr_iata, type AS old_type,
    row(type, dep_lat, dep_lon, arr_lat, arr_lon, departure, arrival) AS earlier
  FROM $refresh_table
), lookup AS $load_airports
SELECT * EXCLUDE (earlier, dep_country, arr_country)
FROM $flights_with_airports
WHERE earlier IS DISTINCT FROM row(type, dep_lat, dep_lon, arr_lat, arr_lon, departure, arrival)
