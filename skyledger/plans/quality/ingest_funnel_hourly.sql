-- The messages that pass each stage, by hour.
SELECT to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start,
  count(*) AS delivered,
  count(DISTINCT seq) AS messages,
  count(DISTINCT seq) FILTER (has_position) AS positioned,
  count(DISTINCT seq) FILTER (passes) AS enriched,
  count(DISTINCT seq) FILTER (passes AND reg_number IS NOT NULL) AS keyed,
  count(DISTINCT seq) FILTER (passes AND length(hex) <> 6) AS hex_nulled,
  count(DISTINCT seq) FILTER (passes AND missed) AS airport_missed
FROM (SELECT *, has_position AND NOT bad_airport AS passes FROM $screened_messages)
GROUP BY hour_start
