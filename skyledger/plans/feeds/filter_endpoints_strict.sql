-- The positioned reports whose airports are both listed with coordinates.
SELECT * FROM $filter_endpoints
WHERE dep_iata IN (SELECT iata FROM airports) AND arr_iata IN (SELECT iata FROM airports)
