-- The current aircraft by the value of each charted field.
WITH served AS $refresh_table
SELECT field, field_value, count(*) AS aircraft, count(*) / (SELECT count(*) FROM served) AS share,
  avg(speed) AS avg_speed, avg(CAST(alt AS DOUBLE)) AS avg_alt
FROM served UNPIVOT INCLUDE NULLS (
  field_value FOR field IN (type, status, flag, airline_iata, aircraft_icao, departure, arrival))
GROUP BY field, field_value
