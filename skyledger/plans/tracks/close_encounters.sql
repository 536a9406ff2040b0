-- The pairs of aircraft with reports within 30 seconds, 300 metres and 9 km.
WITH fixes AS (
  SELECT DISTINCT reg_number, updated, lat, lng, alt FROM $positioned_reports
  WHERE updated > 0 AND alt >= 3000
), pairs AS (
  SELECT a.reg_number AS reg_a, b.reg_number AS reg_b,
    least(a.updated, b.updated) AS since, greatest(a.updated, b.updated) AS until,
    12742 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
      + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)))) AS km
  FROM fixes a JOIN fixes b ON b.updated BETWEEN a.updated - 30 AND a.updated + 30
  WHERE abs(a.alt - b.alt) < 300 AND a.reg_number < b.reg_number
)
SELECT reg_a, reg_b, count(*) AS report_pairs, min(since) AS first_s, max(until) AS last_s, min(km) AS min_km
FROM pairs
WHERE km < 9
GROUP BY ALL
