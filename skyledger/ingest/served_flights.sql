-- The enriched rows of the enclosing statement's "flights", in the served types.
SELECT * REPLACE (CAST(alt AS FLOAT) AS alt, CAST(dir AS FLOAT) AS dir) FROM $enriched_flights
