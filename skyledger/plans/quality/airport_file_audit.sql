-- The faults of each line of the airport file.
WITH lines AS (
  SELECT line_no, iata, name, country_code, max(line_no) OVER (PARTITION BY iata) AS last_line_no,
    CASE WHEN isfinite(TRY_CAST(lat AS DOUBLE)) THEN TRY_CAST(lat AS DOUBLE) END AS y,
    CASE WHEN isfinite(TRY_CAST(lon AS DOUBLE)) THEN TRY_CAST(lon AS DOUBLE) END AS x
  FROM airports
), faults AS (
  SELECT line_no, iata, unnest([
    CASE WHEN coalesce(iata, '') = '' THEN 'no_code' END,
    CASE WHEN iata IS NOT NULL AND line_no < last_line_no THEN 'superseded' END,
    CASE WHEN y IS NULL OR x IS NULL THEN 'bad_coordinate' END,
    CASE WHEN abs(y) > 90 OR abs(x) > 180 THEN 'off_globe' END,
    CASE WHEN coalesce(country_code, '') = '' THEN 'no_country' END,
    CASE WHEN coalesce(name, '') = '' THEN 'no_name' END]) AS fault
  FROM lines
), uses AS (
  SELECT seq, dep_iata AS code FROM flight_reports UNION SELECT seq, arr_iata FROM flight_reports
)
SELECT line_no, fault, iata, count(seq) AS reports
FROM faults LEFT JOIN uses ON code = iata
WHERE fault IS NOT NULL
GROUP BY ALL
