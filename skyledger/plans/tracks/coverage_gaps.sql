-- The one-degree cells in which an airborne step lasts more than ten minutes.
SELECT CAST(floor(lat) AS INT) AS cell_lat, CAST(floor(lng) AS INT) AS cell_lon,
  count(*) AS steps, count(*) FILTER (step_s > 600) AS gaps, gaps / steps AS gap_share,
  CAST(sum(step_s) FILTER (step_s > 600) AS BIGINT) AS silent_s
FROM $track_steps
WHERE status = 'en-route' AND step_s <= 7200
GROUP BY cell_lat, cell_lon
HAVING gaps > 0
