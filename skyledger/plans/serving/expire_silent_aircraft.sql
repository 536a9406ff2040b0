-- How long each aircraft has been silent.
SELECT *, silent_s > 86400 AS expired
FROM (
  SELECT reg_number, seq, status, received_at,
    ((SELECT max(epoch_us(received_at)) FROM flight_reports) - epoch_us(received_at)) // 1000000 AS silent_s
  FROM flight_reports
  WHERE reg_number IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL
  QUALIFY seq = max(seq) OVER (PARTITION BY reg_number))
