-- The occupied Web Mercator tiles at four zoom levels.
SELECT zoom,
  CAST(least(floor(n * (lng + 180) / 360), n - 1) AS INT) AS tile_x,
  CAST(least(floor(n * (1 - asinh(tan(radians(lat))) / pi()) / 2), n - 1) AS INT) AS tile_y,
  count(*) AS reports, count(DISTINCT reg_number) AS aircraft,
  avg(lat) AS centre_lat, avg(lng) AS centre_lon
FROM $positioned_reports, (VALUES (2, 4), (5, 32), (8, 256), (11, 2048)) levels(zoom, n)
WHERE lat BETWEEN -85 AND 85
GROUP BY ALL
