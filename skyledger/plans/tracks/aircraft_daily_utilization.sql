-- Plausible airborne steps, summed per aircraft and day.
SELECT reg_number, CAST(floor(updated / 86400) AS BIGINT) * 86400 AS day_s,
  count(DISTINCT flight_icao) AS flights, CAST(sum(step_s) AS BIGINT) AS airborne_s, sum(km) AS flown_km
FROM $track_steps
WHERE status = 'en-route' AND status1 = 'en-route' AND step_s <= 1800 AND kmh <= 1500
GROUP BY ALL
