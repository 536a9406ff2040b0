-- Timely reports by quarter hour and flight type.
SELECT CAST(floor(updated / 900) AS BIGINT) * 900 AS window_s, type,
  count(*) AS reports, avg(speed) AS avg_speed, max(alt) AS max_alt
FROM $reports_with_airports
WHERE floor(epoch(received_at)) - updated BETWEEN -300 AND 3600
GROUP BY ALL
