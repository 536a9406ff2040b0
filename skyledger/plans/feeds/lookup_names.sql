-- Both airport names of every report.
SELECT seq, dep_iata, arr_iata, departure, arrival FROM $reports_with_airports
