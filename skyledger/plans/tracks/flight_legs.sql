-- A flight's reports on one route, split at pauses of more than an hour.
WITH points AS (
  SELECT *, [reg_number, flight_icao, dep_iata, arr_iata] AS flight
  FROM $positioned_reports
  WHERE list_count([reg_number, flight_icao, dep_iata, arr_iata]) = 4 AND updated IS NOT NULL
  QUALIFY seq = max(seq) OVER (PARTITION BY flight, updated)
), linked AS (
  SELECT *, updated - lag(updated) OVER w AS step_s, lag(lat) OVER w AS lat0, lag(lng) OVER w AS lng0
  FROM points WINDOW w AS (PARTITION BY flight ORDER BY updated)
), numbered AS (
  SELECT *, count(*) FILTER (step_s > 3600) OVER (PARTITION BY flight ORDER BY updated) AS leg,
    12742 * asin(sqrt(least(1, pow(sin(radians(lat - lat0) / 2), 2)
      + cos(radians(lat0)) * cos(radians(lat)) * pow(sin(radians(lng - lng0) / 2), 2)))) AS km
  FROM linked
)
SELECT reg_number, flight_icao, dep_iata, arr_iata,
  min(updated) AS start_s, max(updated) AS end_s, count(*) AS points,
  min(updated) FILTER (status = 'en-route') AS airborne_s,
  min(updated) FILTER (status = 'landed') AS landed_s,
  max(alt) AS max_alt,
  coalesce(sum(km) FILTER (step_s <= 3600 AND km * 3600 / step_s <= 1500), 0) AS track_km
FROM numbered
GROUP BY reg_number, flight_icao, dep_iata, arr_iata, leg
