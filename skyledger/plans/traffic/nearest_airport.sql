-- The nearest airport to each position, by measuring all of them.
WITH measured AS (
  SELECT seq, a.iata, a.country_code, coalesce(a.iata IN (dep_iata, arr_iata), false) AS on_plan,
    12742 * asin(sqrt(least(1, pow(sin(radians(a.lat - r.lat) / 2), 2)
      + cos(radians(r.lat)) * cos(radians(a.lat)) * pow(sin(radians(a.lon - r.lng) / 2), 2)))) AS km
  FROM $positioned_reports r, $located_airports a
)
SELECT seq, best.iata, best.country_code, best.km, best.on_plan
FROM (SELECT seq, min(struct_pack(km, iata, country_code, on_plan)) AS best FROM measured GROUP BY seq)
