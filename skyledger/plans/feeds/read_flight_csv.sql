-- The 19 fields of each flight CSV record as text.
SELECT * FROM (
  SELECT d.file_id, d.line_no, h.text AS title, d.text
  FROM $csv_cells d
  JOIN $csv_cells h ON h.file_id = d.file_id AND h.place = d.place
  WHERE h.is_header AND NOT d.is_header)
PIVOT (max(text) FOR title IN (
  'hex', 'reg_number', 'flag', 'lat', 'lng', 'alt', 'dir', 'speed', 'flight_number', 'flight_icao',
  'flight_iata', 'dep_icao', 'dep_iata', 'arr_icao', 'arr_iata', 'airline_icao', 'airline_iata',
  'aircraft_icao', 'status'))
