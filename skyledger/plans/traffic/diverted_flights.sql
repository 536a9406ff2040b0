-- Landings within 5 km of an airport and more than 50 km from the filed one.
WITH landings AS (
  SELECT r.*, n.iata AS landed_iata,
    12742 * asin(sqrt(least(1, pow(sin(radians(f.lat - r.lat) / 2), 2)
      + cos(radians(r.lat)) * cos(radians(f.lat)) * pow(sin(radians(f.lon - r.lng) / 2), 2)))) AS filed_km,
    12742 * asin(sqrt(least(1, pow(sin(radians(n.lat - r.lat) / 2), 2)
      + cos(radians(r.lat)) * cos(radians(n.lat)) * pow(sin(radians(n.lon - r.lng) / 2), 2)))) AS near_km,
    12742 * asin(sqrt(least(1, pow(sin(radians(n.lat - f.lat) / 2), 2)
      + cos(radians(f.lat)) * cos(radians(n.lat)) * pow(sin(radians(n.lon - f.lon) / 2), 2)))) AS apart_km
  FROM $positioned_reports r
  JOIN $located_airports f ON f.iata = r.arr_iata
  JOIN $located_airports n ON n.lat BETWEEN r.lat - 1 AND r.lat + 1
  WHERE status = 'landed' AND reg_number IS NOT NULL AND flight_icao IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY near_km, n.iata) = 1
)
SELECT reg_number, flight_icao, arr_iata, landed_iata,
  CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS landed_day,
  min(seq) AS first_seq, min(apart_km) AS off_km
FROM landings
WHERE filed_km > 50 AND near_km <= 5
GROUP BY ALL
