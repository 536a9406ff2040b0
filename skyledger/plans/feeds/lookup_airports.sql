-- Both airports and the flight type of every report.
SELECT seq, dep_country, arr_country, type, dep_lat, dep_lon, arr_lat, arr_lon, departure, arrival
FROM $reports_with_airports
