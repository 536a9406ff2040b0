-- Every valid report in the served form.
WITH flights AS (
  SELECT seq, lat, lng AS lon, * EXCLUDE (seq, received_at, lat, lng, updated) FROM flight_reports
)
SELECT * FROM $served_flights
