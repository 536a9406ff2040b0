-- Every report under the names of a message.
SELECT * EXCLUDE (received_at) RENAME (lng AS lon) FROM flight_reports
