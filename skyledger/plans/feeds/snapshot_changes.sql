-- The differences between each usable poll and its poller's one before.
WITH usable AS (
  SELECT snapshot_id, poller_id,
    lag(snapshot_id) OVER (PARTITION BY poller_id ORDER BY snapshot_id) AS before_id
  FROM $polls WHERE response IS NOT NULL
), seen AS (
  SELECT snapshot_id, reg_number, {'lat': lat, 'lng': lng, 'alt': alt, 'status': status} AS fields
  FROM $polled_records
  WHERE reg_number IS NOT NULL
  QUALIFY record_no = max(record_no) OVER (PARTITION BY snapshot_id, reg_number)
), earlier AS (
  SELECT u.snapshot_id, s.reg_number, s.fields FROM usable u JOIN seen s ON s.snapshot_id = u.before_id
)
SELECT snapshot_id, poller_id, reg_number,
  CASE WHEN earlier.fields IS NULL THEN 'appeared' WHEN seen.fields IS NULL THEN 'vanished'
    ELSE 'changed' END AS change,
  unnest(coalesce(seen.fields, earlier.fields))
FROM seen FULL JOIN earlier USING (snapshot_id, reg_number) JOIN usable USING (snapshot_id)
WHERE seen.fields IS DISTINCT FROM earlier.fields
