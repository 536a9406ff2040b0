-- The valid rows of the enclosing statement's "flights", cleaned and enriched.
WITH lookup AS $dedupe_airports
SELECT * EXCLUDE (dep_country, arr_country) REPLACE (CASE WHEN length(hex) = 6 THEN hex END AS hex)
FROM $flights_with_airports
WHERE list_count([lat, lon, dep_lat, dep_lon, arr_lat, arr_lon]) = 6
