-- The positioned reports for which neither airport is listed without coordinates.
SELECT seq, reg_number, dep_iata, arr_iata, lat, lng AS lon, dep_lat, dep_lon, arr_lat, arr_lon
FROM $reports_with_airports
WHERE list_count([lat, lng, dep_lat, dep_lon, arr_lat, arr_lon]) = 6
