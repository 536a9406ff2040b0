-- Each aircraft's message with the greatest report time that is not in the future.
WITH timed AS (
  SELECT seq,
    CASE WHEN json_type(doc, '/updated') LIKE '%BIGINT'
      THEN TRY_CAST(doc ->> 'updated' AS BIGINT) END AS updated,
    * EXCLUDE (seq, value, doc) REPLACE (
      CASE WHEN length(hex) = 6 THEN hex END AS hex,
      TRY_CAST(CAST(json_extract(doc, '/v_speed') AS VARCHAR) AS DOUBLE) AS v_speed)
  FROM $parsed_messages
)
SELECT * EXCLUDE (sent_at) FROM timed
WHERE reg_number IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND updated <= epoch(sent_at) + 300
QUALIFY row_number() OVER (PARTITION BY reg_number ORDER BY updated DESC, seq DESC) = 1
