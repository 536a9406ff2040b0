-- Each unregistered report with the registrations that its address sent just before and after, within a day.
WITH heard AS (
  SELECT seq, epoch_us(received_at) AS heard_us, nullif(reg_number, '') AS reg_number,
    CASE WHEN regexp_full_match(hex, '[0-9A-Fa-f]{6}') THEN upper(hex) END AS address
  FROM flight_reports
), asked AS (
  SELECT r.seq, r.address,
    arg_max(w.reg_number, w.seq) FILTER (w.seq < r.seq) AS before_reg,
    arg_min(w.reg_number, w.seq) FILTER (w.seq > r.seq) AS after_reg
  FROM (FROM heard WHERE reg_number IS NULL) r
  LEFT JOIN (FROM heard WHERE reg_number IS NOT NULL) w
    ON w.address = r.address AND abs(w.heard_us - r.heard_us) <= 86400000000
  GROUP BY ALL
)
SELECT *,
  CASE WHEN address IS NULL THEN 'no_address' WHEN coalesce(before_reg, after_reg) IS NULL THEN 'no_witness'
    WHEN before_reg <> after_reg THEN 'conflict' ELSE 'recovered' END AS verdict,
  CASE WHEN verdict = 'recovered' THEN coalesce(before_reg, after_reg) END AS recovered_reg
FROM asked
