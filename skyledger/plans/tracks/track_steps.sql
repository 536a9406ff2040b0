-- Every track point, with the next one and the step to it.
WITH points AS (
  SELECT * FROM $positioned_reports
  WHERE reg_number IS NOT NULL AND flight_icao IS NOT NULL AND updated IS NOT NULL
  QUALIFY seq = max(seq) OVER (PARTITION BY reg_number, flight_icao, updated)
), linked AS (
  SELECT *, lead(updated) OVER w - updated AS step_s, lead(lat) OVER w AS lat1, lead(lng) OVER w AS lng1,
    lead(alt) OVER w AS alt1, lead(status) OVER w AS status1
  FROM points WINDOW w AS (PARTITION BY reg_number, flight_icao ORDER BY updated)
)
SELECT *,
  12742 * asin(sqrt(least(1, pow(sin(radians(lat1 - lat) / 2), 2)
    + cos(radians(lat)) * cos(radians(lat1)) * pow(sin(radians(lng1 - lng) / 2), 2)))) AS km,
  km * 3600 / step_s AS kmh
FROM linked
