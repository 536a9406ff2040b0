-- The airborne reports that nothing follows within twenty minutes.
SELECT seq, reg_number, flight_icao, received_at + INTERVAL 1200 SECONDS AS alert_at, lat, lng, alt
FROM (
  SELECT *, coalesce(
    lead(received_at) OVER (PARTITION BY reg_number ORDER BY received_at, seq),
    max(received_at) OVER ()) AS next_at
  FROM flight_reports)
WHERE reg_number IS NOT NULL AND status = 'en-route'
  AND epoch_us(next_at) - epoch_us(received_at) > 1200000000
