-- Null, blank and distinct values for each airline and field.
WITH texts AS (
  SELECT CAST(COLUMNS(*) AS VARCHAR)
  FROM (SELECT * EXCLUDE (seq, received_at)
          REPLACE (lat + 0 AS lat, lng + 0 AS lng, alt + 0 AS alt, dir + 0 AS dir) FROM flight_reports)
)
SELECT airline_icao, field, count(*) AS reports,
  count(*) - count(text) AS null_values,
  count(*) FILTER (text SIMILAR TO ' *') AS blank_values,
  count(DISTINCT text) AS distinct_values,
  1 - (null_values + blank_values) / reports AS filled_share
FROM texts UNPIVOT INCLUDE NULLS (text FOR field IN (COLUMNS(* EXCLUDE (airline_icao))))
GROUP BY airline_icao, field
