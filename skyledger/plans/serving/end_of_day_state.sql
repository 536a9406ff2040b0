-- For each day, every aircraft's last positioned report up to it.
WITH dated AS (
  SELECT *, CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS day FROM flight_reports
)
SELECT d.day AS state_day, reg_number, seq, lat, lng AS lon, alt, flight_icao, status,
  CAST(d.day - r.day AS INT) AS days_silent
FROM (SELECT DISTINCT day FROM dated) d JOIN dated r ON r.day <= d.day
WHERE reg_number IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY d.day, reg_number)
