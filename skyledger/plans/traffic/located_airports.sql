-- The airports that lie on the globe.
SELECT * FROM $dedupe_airports WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
