-- The rows of the enclosing statement's "flights", looked up in its "lookup".
SELECT f.*, d.country_code AS dep_country, a.country_code AS arr_country,
  CASE WHEN coalesce(d.country_code, '') = '' OR coalesce(a.country_code, '') = '' THEN 'Unknown'
    WHEN d.country_code = a.country_code THEN 'Domestic' ELSE 'International' END AS type,
  if(d.iata IS NULL, 0, d.lat) AS dep_lat, if(d.iata IS NULL, 0, d.lon) AS dep_lon,
  if(a.iata IS NULL, 0, a.lat) AS arr_lat, if(a.iata IS NULL, 0, a.lon) AS arr_lon,
  d.name AS departure, a.name AS arrival
FROM flights f LEFT JOIN lookup d ON d.iata = f.dep_iata LEFT JOIN lookup a ON a.iata = f.arr_iata
