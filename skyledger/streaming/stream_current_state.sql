-- The last valid message of each aircraft.
WITH flights AS $decode_messages
SELECT * FROM $served_flights
WHERE reg_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY reg_number ORDER BY seq DESC) = 1
