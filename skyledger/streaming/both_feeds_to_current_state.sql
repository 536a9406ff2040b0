-- After each of three runs (files, polls, files again), every aircraft's row from the last run that had one.
WITH filed AS $csv_to_current_state, sent AS (
  SELECT run AS sent_in_run, file_id AS source_id, line_no AS item_no, filed.* EXCLUDE (file_id, line_no)
  FROM filed, (VALUES (1), (3)) runs(run)
  UNION ALL
  SELECT 2, * FROM $api_to_current_state
)
SELECT after_run, sent.* FROM (VALUES (1), (2), (3)) runs(after_run) JOIN sent ON sent_in_run <= after_run
QUALIFY row_number() OVER (PARTITION BY after_run, reg_number ORDER BY sent_in_run DESC) = 1
