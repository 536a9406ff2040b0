-- The hourly departures of the last day and the day before, at airports with earlier departures.
WITH gates AS (
  SELECT *, hour(make_timestamp(epoch_us(received_at))) AS hour FROM $split_reports
  WHERE status = 'scheduled' AND dep_iata IS NOT NULL AND flight_icao IS NOT NULL
)
SELECT dep_iata, hour_of_day,
  count(DISTINCT flight_icao) FILTER (days_back = 0 AND hour = hour_of_day) AS actual,
  count(DISTINCT flight_icao) FILTER (days_back = 1 AND hour = hour_of_day) AS day_before
FROM gates, range(24) hours(hour_of_day)
GROUP BY dep_iata, hour_of_day
HAVING max(days_back) > 0
