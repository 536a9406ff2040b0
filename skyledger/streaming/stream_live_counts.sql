-- The aircraft by the airline and status of their last positioned report.
SELECT airline_iata, status, count(*) AS aircraft, avg(speed) AS avg_speed
FROM (
  SELECT * FROM flight_reports
  WHERE reg_number IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL
  QUALIFY seq = max(seq) OVER (PARTITION BY reg_number))
GROUP BY ALL
