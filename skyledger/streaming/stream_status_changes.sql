-- The reports whose status differs from their aircraft's one before.
SELECT seq, reg_number, received_at, flight_icao, old_status, status,
  CASE old_status || '>' || status
    WHEN 'scheduled>en-route' THEN 'takeoff' WHEN 'landed>en-route' THEN 'takeoff'
    WHEN 'en-route>landed' THEN 'landing' ELSE 'other' END AS event,
  previous_seq
FROM (
  SELECT *, lag(status) OVER w AS old_status, lag(seq) OVER w AS previous_seq
  FROM flight_reports
  WHERE reg_number IS NOT NULL AND status IN ('scheduled', 'en-route', 'landed')
  WINDOW w AS (PARTITION BY reg_number ORDER BY seq))
WHERE old_status <> status
