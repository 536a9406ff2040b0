-- The reports, with the number of days by which they precede the last UTC day.
SELECT *, max(floor(epoch(received_at) / 86400)) OVER () - floor(epoch(received_at) / 86400) AS days_back
FROM flight_reports
