-- Every poll, with its records as a list if it is usable.
SELECT * EXCLUDE (body, document),
  CASE WHEN http_status = 200 AND json_type(document, '/response') = 'ARRAY'
    THEN CAST(json_extract(document, '/response') AS JSON[]) END AS response
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM api_snapshots)
