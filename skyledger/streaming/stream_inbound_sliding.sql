-- Inbound aircraft in the four hour-long windows around each report.
SELECT to_timestamp((floor(epoch(received_at) / 900) - back) * 900) AS window_start, arr_iata,
  count(DISTINCT reg_number) AS aircraft, count(*) AS reports
FROM flight_reports, range(4) quarters(back)
WHERE status = 'en-route' AND arr_iata IS NOT NULL AND reg_number IS NOT NULL
GROUP BY ALL
