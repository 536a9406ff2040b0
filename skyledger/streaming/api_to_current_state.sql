-- The last valid polled record of each aircraft.
WITH flights AS (
  SELECT snapshot_id, record_no, lat, lng AS lon,
    * EXCLUDE (snapshot_id, record_no, lat, lng, updated, v_speed_is_integer)
      REPLACE (CASE WHEN v_speed_is_integer THEN TRY_CAST(v_speed AS INT) END AS v_speed)
  FROM $polled_records
)
SELECT * FROM $served_flights
WHERE reg_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY reg_number ORDER BY snapshot_id DESC, record_no DESC) = 1
