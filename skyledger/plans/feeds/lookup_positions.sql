-- Both airport positions of every report.
SELECT seq, dep_iata, arr_iata, dep_lat, dep_lon, arr_lat, arr_lon FROM $reports_with_airports
