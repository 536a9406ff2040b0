-- The registrations with several legs in the air at once, counted at each take-off.
WITH spans AS (
  SELECT reg_number, airborne_s AS since, coalesce(landed_s, end_s) AS until
  FROM $flight_legs WHERE coalesce(landed_s, end_s) > airborne_s
), levels AS (
  SELECT reg_number, t, count(*) AS legs, count(*) FILTER (since <= t AND t < until) AS aloft
  FROM (SELECT DISTINCT reg_number, since AS t FROM spans) JOIN spans USING (reg_number)
  GROUP BY reg_number, t
)
SELECT reg_number, max(legs) AS legs, max(aloft) AS peak, first(t ORDER BY aloft DESC, t) AS peak_s
FROM levels
GROUP BY reg_number
HAVING peak > 1
