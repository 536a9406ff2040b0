-- The times between a landing and the same aircraft's next take-off from there.
WITH stays AS (
  SELECT arr_iata AS iata, lead(dep_iata) OVER w AS leaves, lead(airborne_s) OVER w - landed_s AS ground_s
  FROM $flight_legs WHERE airborne_s IS NOT NULL
  WINDOW w AS (PARTITION BY reg_number ORDER BY start_s, flight_icao, dep_iata, arr_iata)
)
SELECT iata, count(*) AS turnarounds, min(ground_s) AS min_s, quantile_disc(ground_s, 0.5) AS median_s,
  max(ground_s) AS max_s, avg(ground_s) AS avg_s
FROM stays
WHERE iata = leaves AND ground_s BETWEEN 1 AND 86400
GROUP BY iata
