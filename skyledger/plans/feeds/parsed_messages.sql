-- Every delivery with its JSON object, if it is one, and the declared fields.
WITH objects AS (
  SELECT seq, sent_at, value,
    CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS doc
  FROM (SELECT *, try(decode(value)) AS text FROM flight_messages)
)
-- As JSON text, a string keeps its quotes and so never converts to a number.
SELECT *,
  TRY_CAST(CAST(json_extract(doc, '/position/lat') AS VARCHAR) AS DOUBLE) AS lat,
  TRY_CAST(CAST(json_extract(doc, '/position/lon') AS VARCHAR) AS DOUBLE) AS lon,
  doc ->> 'hex' AS hex, doc ->> 'reg_number' AS reg_number, doc ->> 'flag' AS flag,
  TRY_CAST(CAST(json_extract(doc, '/alt') AS VARCHAR) AS DOUBLE) AS alt,
  TRY_CAST(CAST(json_extract(doc, '/dir') AS VARCHAR) AS DOUBLE) AS dir,
  CASE WHEN json_type(doc, '/speed') LIKE '%BIGINT' THEN TRY_CAST(doc ->> 'speed' AS INT) END AS speed,
  CASE WHEN json_type(doc, '/v_speed') LIKE '%BIGINT' THEN TRY_CAST(doc ->> 'v_speed' AS INT) END AS v_speed,
  doc ->> 'flight_number' AS flight_number,
  doc ->> 'flight_icao' AS flight_icao, doc ->> 'flight_iata' AS flight_iata,
  doc ->> 'dep_icao' AS dep_icao, doc ->> 'dep_iata' AS dep_iata,
  doc ->> 'arr_icao' AS arr_icao, doc ->> 'arr_iata' AS arr_iata,
  doc ->> 'airline_icao' AS airline_icao, doc ->> 'airline_iata' AS airline_iata,
  doc ->> 'aircraft_icao' AS aircraft_icao, doc ->> 'status' AS status
FROM objects
