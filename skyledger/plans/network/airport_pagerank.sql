-- Weighted PageRank by 200 steps of the power method.
WITH RECURSIVE edges AS (
  SELECT dep_iata, arr_iata, count(DISTINCT (flight_icao, floor(epoch(received_at) / 86400))) AS weight
  FROM flight_reports
  WHERE flight_icao IS NOT NULL AND dep_iata <> arr_iata
    AND dep_iata IN (SELECT iata FROM airports) AND arr_iata IN (SELECT iata FROM airports)
  GROUP BY ALL
), nodes AS MATERIALIZED (
  SELECT iata, CAST(sum(leaving) AS BIGINT) AS flights_out, CAST(sum(entering) AS BIGINT) AS flights_in
  FROM (SELECT dep_iata AS iata, weight AS leaving, 0 AS entering FROM edges
        UNION ALL SELECT arr_iata, 0, weight FROM edges)
  GROUP BY iata
), moves AS MATERIALIZED (
  SELECT dep_iata AS iata, arr_iata AS target, 0.85 * weight / flights_out AS chance
  FROM edges JOIN nodes ON iata = dep_iata
  UNION ALL SELECT iata, iata, 0 FROM nodes
), walk(step, iata, score) AS (
  SELECT 0, iata, 1 / count(*) OVER () FROM nodes
  UNION ALL
  SELECT step + 1, target, followed + (1 - sum(followed) OVER ()) / count(*) OVER ()
  FROM (SELECT step, target, sum(score * chance) AS followed FROM walk JOIN moves USING (iata) GROUP BY ALL)
  WHERE step < 200
)
SELECT iata, flights_out, flights_in, score FROM nodes JOIN walk USING (iata) WHERE step = 200
