-- Each report at the gate with its flight's first landing within 18 hours.
SELECT s.seq AS scheduled_seq, s.reg_number, s.flight_icao, s.dep_iata, s.arr_iata, l.seq AS landed_seq,
  (epoch_us(l.received_at) - epoch_us(s.received_at)) // 1000000 AS elapsed_s
FROM flight_reports s
LEFT JOIN (SELECT * FROM flight_reports WHERE status = 'landed') l
  ON l.reg_number = s.reg_number AND l.flight_icao = s.flight_icao
  AND l.received_at > s.received_at AND epoch_us(l.received_at) <= epoch_us(s.received_at) + 64800000000
WHERE s.status = 'scheduled' AND s.reg_number IS NOT NULL AND s.flight_icao IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s.seq ORDER BY l.received_at, l.seq) = 1
