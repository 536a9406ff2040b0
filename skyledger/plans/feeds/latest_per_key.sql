-- The last report of each registration.
SELECT * FROM flight_reports
WHERE reg_number IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY reg_number)
