-- Every valid delivery, enriched.
WITH flights AS $decode_messages
SELECT * FROM $enriched_flights
