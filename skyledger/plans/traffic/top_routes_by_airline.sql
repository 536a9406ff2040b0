-- The five routes with the most flights for each airline.
WITH routes AS (
  SELECT airline_iata, dep_iata, arr_iata, departure, arrival,
    count(DISTINCT (flight_icao, floor(epoch(received_at) / 86400))) AS flights
  FROM $reports_with_airports
  WHERE list_count([airline_iata, flight_icao, dep_iata, arr_iata]) = 4
  GROUP BY ALL
)
SELECT airline_iata,
  CAST(row_number() OVER (PARTITION BY airline_iata
    ORDER BY flights DESC, dep_iata, arr_iata) AS INT) AS place,
  dep_iata, arr_iata, departure, arrival, flights,
  flights / sum(flights) OVER (PARTITION BY airline_iata) AS share
FROM routes
QUALIFY place <= 5
