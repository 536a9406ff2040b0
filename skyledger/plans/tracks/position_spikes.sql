-- The points with an impossible step on both sides.
SELECT seq, reg_number, flight_icao, updated, lat, lng,
  lag(kmh) OVER (PARTITION BY reg_number, flight_icao ORDER BY updated) AS in_kmh, kmh AS out_kmh
FROM $track_steps
QUALIFY in_kmh > 1500 AND out_kmh > 1500
