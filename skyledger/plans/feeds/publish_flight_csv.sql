-- The messages of the file producer.
SELECT file_id, line_no, lat, lng AS lon, * EXCLUDE (file_id, line_no, lat, lng) FROM $cast_columns
