-- The records of each accepted file that come before its first bad line.
SELECT r.* EXCLUDE (bad_cells)
FROM $cast_flight_csv_lenient r JOIN $validate_flight_csv f ON f.file_id = r.file_id
WHERE f.verdict = 'ok' OR (f.verdict = 'stopped' AND r.line_no < f.first_bad_line)
