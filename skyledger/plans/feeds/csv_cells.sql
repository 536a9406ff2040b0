-- Every cell of every non-empty flight CSV line, with its place in the line.
SELECT file_id, line_no, place, is_header,
  nullif(CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '') AS text
FROM (
  SELECT file_id, line_no, is_header, generate_subscripts(raw, 1) AS place, unnest(raw) AS cell
  FROM (
    SELECT file_id, line_no, line, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
      regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS raw
    FROM flight_csv_lines)
  WHERE is_header OR line <> '')
