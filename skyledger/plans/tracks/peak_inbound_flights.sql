-- The legs inbound at every second at which their number can change, counted one by one.
WITH spans AS (
  SELECT arr_iata, airborne_s AS since, coalesce(landed_s, end_s) AS until
  FROM $flight_legs WHERE coalesce(landed_s, end_s) > airborne_s
), moments AS (
  SELECT arr_iata, since AS t FROM spans UNION SELECT arr_iata, until FROM spans
), levels AS (
  SELECT arr_iata, t, count(*) AS legs, count(*) FILTER (since <= t AND t < until) AS inbound,
    lead(t) OVER (PARTITION BY arr_iata ORDER BY t) - t AS lasts
  FROM moments JOIN spans USING (arr_iata)
  GROUP BY arr_iata, t
)
SELECT arr_iata, max(legs) AS legs, max(inbound) AS peak, first(t ORDER BY inbound DESC, t) AS peak_s,
  CAST(sum(lasts) FILTER (inbound > 0) AS BIGINT) AS busy_s
FROM levels
GROUP BY arr_iata
