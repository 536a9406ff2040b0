-- The flight type of every report.
SELECT seq, type FROM $reports_with_airports
