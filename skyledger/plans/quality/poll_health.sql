-- The outcomes and the longest outage of each poller.
WITH polls AS (
  SELECT *, response IS NOT NULL AS good,
    row_number() OVER (PARTITION BY poller_id ORDER BY snapshot_id)
      - row_number() OVER (PARTITION BY poller_id, response IS NULL ORDER BY snapshot_id) AS streak
  FROM $polls
)
SELECT poller_id, count(*) AS polls,
  count(*) FILTER (http_status IS NULL) AS no_answer,
  count(*) FILTER (http_status <> 200) AS http_error,
  count(*) FILTER (http_status = 200 AND NOT good) AS bad_body,
  count(*) FILTER (good) AS usable,
  CAST(coalesce(sum(len(response)), 0) AS BIGINT) AS records,
  coalesce(max(streak_length) FILTER (NOT good), 0) AS longest_outage,
  max(polled_at) FILTER (good) AS last_usable_at
FROM (SELECT *, count(*) OVER (PARTITION BY poller_id, good, streak) AS streak_length FROM polls)
GROUP BY poller_id
