-- The true time to landing of the last day's cases, and the median of the days before.
WITH reports AS $split_reports, cases AS (
  SELECT c.seq, c.days_back, min(l.updated - c.updated) AS actual_s
  FROM reports c
  LEFT JOIN reports l ON l.status = 'landed' AND l.reg_number = c.reg_number
    AND l.flight_icao = c.flight_icao AND l.updated - c.updated BETWEEN 1 AND 64800
  WHERE c.status = 'en-route' AND abs(c.lat) <= 90 AND abs(c.lng) <= 180
    AND c.reg_number IS NOT NULL AND c.flight_icao IS NOT NULL AND c.updated IS NOT NULL
    AND c.arr_iata IN (SELECT iata FROM $located_airports)
  GROUP BY ALL
)
SELECT seq, actual_s, (SELECT median(actual_s) FROM cases WHERE days_back > 0) AS median_s
FROM cases
WHERE days_back = 0
