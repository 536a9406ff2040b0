-- The reports with both coordinates.
SELECT seq, reg_number, lat, lng AS lon FROM flight_reports WHERE lat IS NOT NULL AND lng IS NOT NULL
