-- The declared fields of every delivery.
SELECT * EXCLUDE (sent_at, value, doc) FROM $parsed_messages
