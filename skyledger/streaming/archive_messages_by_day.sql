-- The distinct messages of each UTC hour.
SELECT CAST(sent AS DATE) AS sent_day, CAST(hour(sent) AS INT) AS sent_hour,
  count(*) AS messages, count(lat + lon) AS positioned, count(DISTINCT reg_number) AS aircraft,
  min(seq) AS first_seq, max(seq) AS last_seq,
  CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS value_bytes
FROM (SELECT DISTINCT *, make_timestamp(epoch_us(sent_at)) AS sent FROM $parsed_messages)
GROUP BY sent_day, sent_hour
