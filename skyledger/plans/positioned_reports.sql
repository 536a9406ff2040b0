-- The reports whose position lies on the globe.
SELECT * FROM flight_reports WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
