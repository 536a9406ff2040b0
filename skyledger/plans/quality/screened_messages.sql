-- Every delivery with the checks of the main job.
SELECT m.*,
  m.lat IS NOT NULL AND m.lon IS NOT NULL AS has_position,
  (d.iata IS NOT NULL AND d.lat + d.lon IS NULL)
    OR (a.iata IS NOT NULL AND a.lat + a.lon IS NULL) AS bad_airport,
  d.iata IS NULL OR a.iata IS NULL AS missed
FROM $parsed_messages m
LEFT JOIN $dedupe_airports d ON d.iata = m.dep_iata
LEFT JOIN $dedupe_airports a ON a.iata = m.arr_iata
