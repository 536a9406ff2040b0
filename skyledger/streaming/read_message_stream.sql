-- The size and checksum of every delivery.
SELECT seq, sent_at, CAST(octet_length(value) AS INT) AS value_bytes, md5(value) AS value_md5
FROM flight_messages
