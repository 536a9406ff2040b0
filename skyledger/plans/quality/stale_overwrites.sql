-- The reports that are older than one which arrived before them.
SELECT seq, reg_number, updated, newest_updated, newest_updated - updated AS behind_s, still_current
FROM (
  SELECT *, seq = max(seq) OVER (PARTITION BY reg_number) AS still_current,
    max(updated) OVER (PARTITION BY reg_number ORDER BY seq
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_updated
  FROM flight_reports WHERE reg_number IS NOT NULL AND updated IS NOT NULL)
WHERE updated < newest_updated
