-- The runs of airborne reports that turn through a full circle.
WITH points AS (
  SELECT * FROM flight_reports
  WHERE status = 'en-route' AND dir BETWEEN 0 AND 360
    AND reg_number IS NOT NULL AND flight_icao IS NOT NULL AND updated IS NOT NULL
  QUALIFY seq = max(seq) OVER (PARTITION BY reg_number, flight_icao, updated)
), linked AS (
  SELECT *, updated - lag(updated) OVER w AS step_s,
    (floor(dir) - floor(lag(dir) OVER w) + 540) % 360 - 180 AS turn
  FROM points WINDOW w AS (PARTITION BY reg_number, flight_icao ORDER BY updated)
), numbered AS (
  SELECT *, count(*) FILTER (step_s > 120) OVER (PARTITION BY reg_number, flight_icao ORDER BY updated) AS run
  FROM linked
)
SELECT reg_number, flight_icao, min(updated) AS start_s, max(updated) AS end_s, count(*) AS points,
  CAST(sum(turn) FILTER (step_s <= 120) AS BIGINT) AS turn_deg,
  first(arr_iata ORDER BY updated) AS arr_iata, avg(alt) AS avg_alt
FROM numbered
GROUP BY reg_number, flight_icao, run
HAVING abs(turn_deg) >= 360
