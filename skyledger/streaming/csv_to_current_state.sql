-- The last valid CSV record of each aircraft.
WITH flights AS (
  SELECT file_id, line_no, lat, lon, hex, reg_number, flag, alt, dir, speed, CAST(NULL AS INT) AS v_speed,
    * EXCLUDE (file_id, line_no, lat, lon, hex, reg_number, flag, alt, dir, speed)
  FROM $publish_flight_csv
)
SELECT * FROM $served_flights
WHERE reg_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY reg_number ORDER BY file_id DESC, line_no DESC) = 1
