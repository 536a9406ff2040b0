-- The position of each track at every full minute.
WITH ticks AS (
  SELECT *, 180 - (180 - (lng1 - lng) + 720) % 360 AS east,
    unnest(range(CAST(ceil(updated / 60) AS BIGINT) * 60,
      updated + if(step_s <= 900, step_s, 1), 60)) AS tick_s
  FROM $track_steps
), moved AS (
  SELECT *, tick_s = updated AS observed, (tick_s - updated) / step_s AS part, lng + east * part AS unwrapped
  FROM ticks
)
SELECT reg_number, flight_icao, tick_s, observed,
  if(observed, lat, lat + (lat1 - lat) * part) AS lat,
  if(observed, lng, unwrapped - if(abs(unwrapped) > 180, 360 * sign(unwrapped)::INT, 0)) AS lng,
  if(observed, alt, alt + (alt1 - alt) * part) AS alt
FROM moved
