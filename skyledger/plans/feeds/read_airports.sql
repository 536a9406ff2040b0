-- Every data line of the raw airport file.
WITH cells AS (
  SELECT line_no, generate_subscripts(raw, 1) AS place, unnest(raw) AS cell
  FROM (SELECT line_no, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS raw
        FROM airport_csv_lines WHERE line <> '')
), texts AS (
  SELECT line_no, place, line_no = min(line_no) OVER () AS is_header,
    nullif(CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '') AS text
  FROM cells
)
SELECT
  max(d.text) FILTER (h.text = 'iata') AS iata,
  max(d.text) FILTER (h.text = 'Name') AS name,
  max(d.text) FILTER (h.text = 'country_code') AS country_code,
  max(TRY_CAST(d.text AS DOUBLE)) FILTER (h.text = 'lat' AND isfinite(TRY_CAST(d.text AS DOUBLE))) AS lat,
  max(TRY_CAST(d.text AS DOUBLE)) FILTER (h.text = 'lon' AND isfinite(TRY_CAST(d.text AS DOUBLE))) AS lon,
  d.line_no
FROM texts d JOIN texts h ON h.place = d.place AND h.is_header AND NOT d.is_header
GROUP BY d.line_no
