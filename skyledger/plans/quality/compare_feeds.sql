-- Each registration's last identity in both feeds.
WITH api AS (
  SELECT reg_number, hex, aircraft_icao, count(*) OVER (PARTITION BY reg_number) AS records
  FROM $polled_records WHERE reg_number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY reg_number ORDER BY snapshot_id DESC, record_no DESC) = 1
), csv AS (
  SELECT reg_number, hex, aircraft_icao, count(*) OVER (PARTITION BY reg_number) AS records
  FROM $cast_columns WHERE reg_number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY reg_number ORDER BY file_id DESC, line_no DESC) = 1
), letters AS (
  SELECT 'abcdefghijklmnopqrstuvwxyz' AS small, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS big
)
SELECT reg_number, coalesce(api.records, 0) AS api_records, coalesce(csv.records, 0) AS csv_records,
  api.hex AS api_hex, csv.hex AS csv_hex,
  api.aircraft_icao AS api_aircraft_icao, csv.aircraft_icao AS csv_aircraft_icao,
  CASE WHEN csv.records IS NULL THEN 'only_api' WHEN api.records IS NULL THEN 'only_csv'
    WHEN [translate(api.hex, small, big), translate(api.aircraft_icao, small, big)] IS NOT DISTINCT FROM
      [translate(csv.hex, small, big), translate(csv.aircraft_icao, small, big)] THEN 'agree'
    ELSE 'differ' END AS verdict
FROM api FULL JOIN csv USING (reg_number), letters
