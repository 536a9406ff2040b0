-- The messages of the feed producer.
SELECT snapshot_id, record_no, lat, lng AS lon,
  * EXCLUDE (snapshot_id, record_no, lat, lng, updated), updated
FROM $read_api_snapshots
