-- Traffic for every combination of origin and destination country.
SELECT ['pair', 'origin', 'destination', 'total'][grouping(dep, arr) + 1] AS level,
  dep AS dep_country, arr AS arr_country, count(*) AS reports,
  count(*) FILTER (type = 'Domestic') AS domestic_reports,
  count(*) FILTER (type = 'International') AS international_reports,
  count(*) FILTER (type = 'Unknown') AS unknown_reports,
  count(DISTINCT reg_number) AS aircraft
FROM (SELECT *, nullif(dep_country, '') AS dep, nullif(arr_country, '') AS arr FROM $reports_with_airports)
GROUP BY CUBE (dep, arr)
