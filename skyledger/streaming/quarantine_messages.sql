-- The messages that the main job drops, with the first reason that applies.
SELECT DISTINCT * FROM (
  SELECT seq, sent_at,
    CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty' WHEN doc IS NULL THEN 'malformed'
      WHEN NOT has_position THEN 'no_position' WHEN bad_airport THEN 'bad_airport'
      WHEN reg_number IS NULL THEN 'no_reg_number' END AS reason,
    reg_number, coalesce(octet_length(value), 0) AS value_bytes
  FROM $screened_messages)
WHERE reason IS NOT NULL
