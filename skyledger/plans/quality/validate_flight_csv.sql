-- The verdict on each flight CSV file.
WITH headers AS (
  SELECT file_id, list(text) AS titles FROM $csv_cells WHERE is_header GROUP BY file_id
), lacking AS (
  SELECT file_id, coalesce(array_to_string(list_sort([field FOR field IN [
      'hex', 'reg_number', 'flag', 'lat', 'lng', 'alt', 'dir', 'speed', 'flight_number', 'flight_icao',
      'flight_iata', 'dep_icao', 'dep_iata', 'arr_icao', 'arr_iata', 'airline_icao', 'airline_iata',
      'aircraft_icao', 'status'] IF NOT list_contains(titles, field)]), ','), '') AS missing_fields
  FROM headers
)
SELECT file_id, count(line_no) AS records, missing_fields,
  count(*) FILTER (bad_cells > 0) AS bad_lines,
  min(line_no) FILTER (bad_cells > 0) AS first_bad_line,
  CASE WHEN missing_fields <> '' THEN 'refused' WHEN bad_lines > 0 THEN 'stopped' ELSE 'ok' END AS verdict
FROM lacking LEFT JOIN $cast_flight_csv_lenient USING (file_id)
GROUP BY file_id, missing_fields
