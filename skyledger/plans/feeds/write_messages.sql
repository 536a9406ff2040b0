-- Every report as a consumer of its message sees it.
SELECT seq, received_at AS sent_at, lat, lng AS lon,
  * EXCLUDE (seq, received_at, lat, lng, updated) REPLACE (CAST(v_speed AS DOUBLE) AS v_speed), updated
FROM flight_reports
