-- The last line of each airport code, with numeric coordinates.
SELECT iata, name, country_code,
  CASE WHEN isfinite(TRY_CAST(lat AS DOUBLE)) THEN TRY_CAST(lat AS DOUBLE) END AS lat,
  CASE WHEN isfinite(TRY_CAST(lon AS DOUBLE)) THEN TRY_CAST(lon AS DOUBLE) END AS lon,
  line_no
FROM airports
WHERE iata IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY iata)
