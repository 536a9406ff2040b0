-- The runs of equal flight, airports and status of each aircraft.
WITH marked AS (
  SELECT *, [flight_icao, dep_iata, arr_iata, status] IS DISTINCT FROM
    lag([flight_icao, dep_iata, arr_iata, status]) OVER (PARTITION BY reg_number ORDER BY seq) AS starts
  FROM flight_reports WHERE reg_number IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY reg_number ORDER BY seq) AS version_no FROM marked
)
SELECT reg_number, version_no, flight_icao, dep_iata, arr_iata, status,
  min(seq) AS first_seq, arg_min(received_at, seq) AS valid_from,
  lead(arg_min(received_at, seq)) OVER (PARTITION BY reg_number ORDER BY version_no) AS valid_to,
  count(*) AS reports
FROM numbered
GROUP BY reg_number, version_no, flight_icao, dep_iata, arr_iata, status
