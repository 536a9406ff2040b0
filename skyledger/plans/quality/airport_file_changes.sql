-- How each code differs between the two editions of the airport file.
WITH in_use AS $dedupe_airports, upcoming AS $load_airports, changes(iata, change) AS (
  SELECT iata, 'added' FROM upcoming ANTI JOIN in_use USING (iata)
  UNION ALL
  SELECT iata, 'removed' FROM in_use ANTI JOIN upcoming USING (iata)
  UNION ALL
  SELECT iata, unnest([
    CASE WHEN coalesce(o.name, '') <> coalesce(n.name, '') THEN 'renamed' END,
    CASE WHEN [o.lat, o.lon] IS DISTINCT FROM [n.lat, n.lon] THEN 'moved' END,
    CASE WHEN coalesce(o.country_code, '') <> coalesce(n.country_code, '') THEN 'other_country' END])
  FROM in_use o JOIN upcoming n USING (iata)
), uses AS (
  SELECT seq, dep_iata AS iata FROM flight_reports UNION SELECT seq, arr_iata FROM flight_reports
)
SELECT iata, change, count(seq) AS reports
FROM changes LEFT JOIN uses USING (iata)
WHERE change IS NOT NULL
GROUP BY ALL
