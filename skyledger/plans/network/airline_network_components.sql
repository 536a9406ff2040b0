-- Everything that each airport reaches within one airline's links.
WITH RECURSIVE routes AS (
  SELECT airline_iata, dep_iata, arr_iata FROM flight_reports
  WHERE airline_iata <> '' AND dep_iata <> '' AND arr_iata <> '' AND dep_iata <> arr_iata
), links(airline_iata, iata, other) AS MATERIALIZED (
  SELECT * FROM (SELECT * FROM routes UNION SELECT airline_iata, arr_iata, dep_iata FROM routes)
), reached(airline_iata, iata, other) AS (
  SELECT airline_iata, iata, iata FROM links
  UNION
  SELECT r.airline_iata, r.iata, l.other
  FROM reached r JOIN links l ON l.airline_iata = r.airline_iata AND l.iata = r.other
)
SELECT airline_iata, iata, min(other) AS component, count(*) AS component_size,
  count(links.other) AS neighbours
FROM reached LEFT JOIN links USING (airline_iata, iata, other)
GROUP BY airline_iata, iata
