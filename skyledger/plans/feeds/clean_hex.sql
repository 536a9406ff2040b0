-- Transponder addresses of six characters.
SELECT seq, reg_number, CASE WHEN length(hex) = 6 THEN hex END AS hex FROM flight_reports
