-- The last valid message of each aircraft among those of the last day.
WITH flights AS (SELECT * FROM $decode_messages WHERE seq IN $last_day_messages)
SELECT * FROM $served_flights
WHERE reg_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY reg_number ORDER BY seq DESC) = 1
