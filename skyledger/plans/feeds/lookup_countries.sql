-- Both countries of every report.
SELECT seq, dep_iata, arr_iata, dep_country, arr_country FROM $reports_with_airports
