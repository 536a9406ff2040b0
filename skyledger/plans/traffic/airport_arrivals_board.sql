-- The ten aircraft due first at each airport in each hour.
WITH latest AS (
  SELECT *, to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start
  FROM $positioned_reports WHERE reg_number IS NOT NULL
  QUALIFY seq = max(seq) OVER (PARTITION BY hour_start, reg_number)
), inbound AS (
  SELECT r.*, a.name,
    12742 * asin(sqrt(least(1, pow(sin(radians(a.lat - r.lat) / 2), 2)
      + cos(radians(r.lat)) * cos(radians(a.lat)) * pow(sin(radians(a.lon - r.lng) / 2), 2)))) AS km
  FROM latest r JOIN $located_airports a ON a.iata = r.arr_iata
  WHERE status = 'en-route' AND speed > 0
)
SELECT hour_start, arr_iata,
  CAST(row_number() OVER (PARTITION BY hour_start, arr_iata ORDER BY 60 * km / speed, seq) AS INT) AS place,
  name AS arrival, reg_number, flight_iata, seq, km AS km_to_go, 60 * km / speed AS minutes_to_go
FROM inbound
QUALIFY place <= 10
