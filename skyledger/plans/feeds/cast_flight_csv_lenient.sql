-- Typed flight CSV records, counting the cells that are no number of their type.
WITH typed AS (
  SELECT * REPLACE (
      CASE WHEN isfinite(TRY_CAST(t.lat AS DOUBLE)) THEN TRY_CAST(t.lat AS DOUBLE) END AS lat,
      CASE WHEN isfinite(TRY_CAST(t.lng AS DOUBLE)) THEN TRY_CAST(t.lng AS DOUBLE) END AS lng,
      CASE WHEN isfinite(TRY_CAST(t.alt AS DOUBLE)) THEN TRY_CAST(t.alt AS DOUBLE) END AS alt,
      CASE WHEN isfinite(TRY_CAST(t.dir AS DOUBLE)) THEN TRY_CAST(t.dir AS DOUBLE) END AS dir,
      CASE WHEN trim(t.speed) SIMILAR TO '[+-]?[0-9]+' THEN TRY_CAST(t.speed AS INT) END AS speed),
    list_count([t.lat, t.lng, t.alt, t.dir, t.speed]) AS filled
  FROM $read_flight_csv t
)
SELECT * EXCLUDE (filled), CAST(filled - list_count([lat, lng, alt, dir, speed]) AS INT) AS bad_cells
FROM typed
