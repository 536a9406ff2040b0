-- The records of usable polls.
SELECT * EXCLUDE (v_speed_is_integer) FROM $polled_records
