-- The last line of each code in the raw airport file.
SELECT * FROM $read_airports
WHERE iata IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY iata)
