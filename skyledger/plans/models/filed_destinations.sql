-- The filed destination of the last day's cases, and their origin's commonest on the days before.
WITH cases AS (
  SELECT * FROM $split_reports
  WHERE status = 'en-route' AND dep_iata IS NOT NULL AND abs(lat) <= 90 AND abs(lng) <= 180
), origins AS (
  SELECT dep_iata, mode(arr_iata) AS commonest FROM cases WHERE days_back > 0 GROUP BY dep_iata
)
SELECT seq, arr_iata, coalesce(commonest, (SELECT mode(arr_iata) FROM cases WHERE days_back > 0)) AS commonest
FROM cases LEFT JOIN origins USING (dep_iata)
WHERE days_back = 0
