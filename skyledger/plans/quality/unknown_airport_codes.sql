-- The codes that flights use and the airport file lacks.
WITH uses AS (
  SELECT dep_iata AS code, true AS departs, status = 'scheduled' AS grounded, reg_number, lat, lng
  FROM flight_reports
  UNION ALL
  SELECT arr_iata, false, status = 'landed', reg_number, lat, lng FROM flight_reports
), listed AS (
  SELECT DISTINCT iata FROM airports WHERE iata IS NOT NULL
)
SELECT code, count(*) FILTER (departs) AS dep_reports, count(*) FILTER (NOT departs) AS arr_reports,
  count(DISTINCT reg_number) AS aircraft, max(listed.iata) AS suggestion,
  quantile_disc(lat, 0.5) FILTER (grounded AND abs(lat) <= 90 AND abs(lng) <= 180) AS likely_lat,
  quantile_disc(lng, 0.5) FILTER (grounded AND abs(lat) <= 90 AND abs(lng) <= 180) AS likely_lon
FROM uses LEFT JOIN listed ON listed.iata = upper(trim(code, ' '))
WHERE code IS NOT NULL AND code NOT IN (SELECT iata FROM listed)
GROUP BY code
