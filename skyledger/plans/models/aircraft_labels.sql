-- The label of each aircraft that is not trained on, and the commonest label of those that are.
WITH flying AS (
  SELECT *, count(aircraft_icao) OVER (PARTITION BY reg_number, aircraft_icao) AS votes
  FROM $split_reports WHERE status = 'en-route' AND reg_number IS NOT NULL
), aircraft AS (
  SELECT reg_number, first(aircraft_icao ORDER BY votes DESC, aircraft_icao) AS label,
    label IS NOT NULL AND max(days_back) > 0 AS trained_on
  FROM flying GROUP BY reg_number
)
SELECT reg_number, label, (SELECT mode(label) FROM aircraft WHERE trained_on) AS commonest
FROM aircraft
WHERE NOT trained_on
