-- Every registration that each one reaches through shared addresses.
WITH RECURSIVE links AS MATERIALIZED (
  SELECT DISTINCT reg_number, upper(hex) AS address FROM flight_reports
  WHERE reg_number <> '' AND hex SIMILAR TO '[0-9A-Fa-f]{6}'
), reached(reg_number, other) AS (
  SELECT reg_number, reg_number FROM links
  UNION
  SELECT r.reg_number, b.reg_number
  FROM reached r JOIN links a ON a.reg_number = r.other JOIN links b ON b.address = a.address
)
SELECT r.reg_number, min(other) AS group_reg, count(DISTINCT other) AS group_regs,
  count(DISTINCT address) AS group_hexes, count(*) FILTER (other = r.reg_number) AS own_hexes
FROM reached r JOIN links l ON l.reg_number = r.other
GROUP BY r.reg_number
