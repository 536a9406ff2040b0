-- Each aircraft's last report, its first day, and the number of days that raised its seq.
WITH offers AS (
  SELECT reg_number, CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS day, max(seq) AS seq
  FROM flight_reports GROUP BY ALL
), taken AS (
  SELECT * FROM offers QUALIFY seq = max(seq) OVER (PARTITION BY reg_number ORDER BY day)
)
SELECT r.*, inserted_on, writes
FROM $latest_per_key r
JOIN (SELECT reg_number, min(day) AS inserted_on, count(*) AS writes FROM taken GROUP BY ALL)
  USING (reg_number)
