-- The table of an unbroken run, marking the rows of the last day.
SELECT seq, if(seq IN $last_day_messages, 2, 1) AS written_in_run, * EXCLUDE (seq)
FROM $stream_current_state
