-- Flight times and stretch on each route.
WITH legs AS (
  SELECT l.*,
    12742 * asin(sqrt(least(1, pow(sin(radians(a.lat - d.lat) / 2), 2)
      + cos(radians(d.lat)) * cos(radians(a.lat)) * pow(sin(radians(a.lon - d.lon) / 2), 2)))) AS direct_km
  FROM $flight_legs l
  JOIN $located_airports d ON d.iata = l.dep_iata
  JOIN $located_airports a ON a.iata = l.arr_iata
  WHERE landed_s > airborne_s
)
SELECT dep_iata, arr_iata, direct_km, count(*) AS legs,
  quantile_disc(landed_s - airborne_s, 0.5) AS p50_s, quantile_disc(landed_s - airborne_s, 0.9) AS p90_s,
  avg(track_km / direct_km) AS avg_stretch, max(track_km / direct_km) AS max_stretch
FROM legs
WHERE direct_km > 1
GROUP BY ALL
