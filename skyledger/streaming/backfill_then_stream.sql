-- The topic's aircraft, and the archive's that the topic lacks.
WITH live AS $stream_current_state
SELECT 'topic' AS origin, * FROM live
UNION ALL
SELECT 'archive', * FROM $refresh_table WHERE reg_number NOT IN (SELECT reg_number FROM live)
