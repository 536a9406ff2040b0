-- The shortest walks of each number of flights, extended for as long as they improve on all before.
WITH RECURSIVE routes AS MATERIALIZED (
  SELECT dep_iata, arr_iata, count(*) AS reports,
    12742 * asin(sqrt(least(1, pow(sin(radians(a.lat - d.lat) / 2), 2)
      + cos(radians(d.lat)) * cos(radians(a.lat)) * pow(sin(radians(a.lon - d.lon) / 2), 2)))) AS km
  FROM flight_reports
  JOIN $located_airports d ON d.iata = dep_iata
  JOIN $located_airports a ON a.iata = arr_iata
  WHERE dep_iata <> arr_iata
  GROUP BY ALL
), hubs AS (
  SELECT dep_iata AS hub FROM routes GROUP BY dep_iata ORDER BY sum(reports) DESC, dep_iata LIMIT 10
), best(hub, iata, min_km, min_hops) USING KEY (hub, iata) AS (
  SELECT hub, hub, CAST(0 AS DOUBLE), 0 FROM hubs
  UNION ALL
  SELECT b.hub, r.arr_iata, min(b.min_km + r.km), least(min(b.min_hops + 1), min(known.min_hops))
  FROM best b
  JOIN routes r ON r.dep_iata = b.iata
  LEFT JOIN recurring.best known ON known.hub = b.hub AND known.iata = r.arr_iata
  WHERE known.min_km IS NULL OR b.min_km + r.km < known.min_km
  GROUP BY b.hub, r.arr_iata
)
SELECT * FROM best WHERE hub <> iata
