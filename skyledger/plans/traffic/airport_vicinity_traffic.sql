-- The traffic within 50 km of each airport, by hour.
WITH near AS (
  SELECT r.*, a.iata
  FROM $positioned_reports r JOIN $located_airports a ON a.lat BETWEEN r.lat - 1 AND r.lat + 1
  WHERE 12742 * asin(sqrt(least(1, pow(sin(radians(a.lat - r.lat) / 2), 2)
    + cos(radians(r.lat)) * cos(radians(a.lat)) * pow(sin(radians(a.lon - r.lng) / 2), 2)))) <= 50
)
SELECT iata, to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start,
  count(*) AS reports, count(DISTINCT reg_number) AS aircraft,
  aircraft - count(DISTINCT reg_number) FILTER (iata IN (dep_iata, arr_iata)) AS passing_aircraft,
  min(alt) AS min_alt
FROM near
GROUP BY iata, hour_start
