-- The last valid report of each aircraft.
SELECT * FROM $to_serving_schema
WHERE reg_number IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY reg_number)
