-- Every report with all that the lookup adds.
WITH flights AS (SELECT * FROM flight_reports), lookup AS $dedupe_airports
SELECT * FROM $flights_with_airports
