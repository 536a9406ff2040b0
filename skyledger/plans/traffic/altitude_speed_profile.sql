-- Speeds by aircraft type and altitude band.
SELECT aircraft_icao, CAST(floor(alt / 1000) * 1000 AS INT) AS alt_band,
  count(*) AS reports, avg(speed) AS avg_speed,
  quantile_disc(speed, 0.05) AS p05_speed, quantile_disc(speed, 0.5) AS p50_speed,
  quantile_disc(speed, 0.95) AS p95_speed, avg(v_speed) AS avg_v_speed
FROM flight_reports
WHERE status = 'en-route' AND speed IS NOT NULL AND alt BETWEEN -1000 AND 30000
GROUP BY ALL
