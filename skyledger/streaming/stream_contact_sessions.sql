-- Each aircraft's timely reports, split at silences of more than half an hour.
WITH linked AS (
  SELECT *, updated - lag(updated) OVER (PARTITION BY reg_number ORDER BY updated) AS silence
  FROM flight_reports
  WHERE reg_number IS NOT NULL AND floor(epoch(received_at)) - updated BETWEEN -300 AND 86400
)
SELECT reg_number, min(updated) AS start_s, max(updated) AS end_s, count(*) AS reports, max(alt) AS max_alt
FROM (SELECT *, count(*) FILTER (silence > 1800) OVER (PARTITION BY reg_number ORDER BY updated) AS period
      FROM linked)
GROUP BY reg_number, period
