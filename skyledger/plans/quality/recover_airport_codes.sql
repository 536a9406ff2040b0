-- The ends without a listed IATA code, with the listed code that most reports give their ICAO code.
WITH ends AS (
  SELECT *, coalesce(filed_iata IN (SELECT iata FROM airports), false) AS listed
  FROM (SELECT seq, 'dep' AS side, dep_icao AS icao, dep_iata AS filed_iata FROM flight_reports
        UNION ALL SELECT seq, 'arr', arr_icao, arr_iata FROM flight_reports)
  WHERE icao <> ''
), meanings AS (
  SELECT icao, filed_iata AS iata, count(*) / sum(count(*)) OVER (PARTITION BY icao) AS agreement
  FROM ends WHERE listed GROUP BY icao, filed_iata
)
SELECT seq, side, icao, filed_iata, iata, agreement
FROM ends JOIN meanings USING (icao)
WHERE NOT listed AND agreement > 0.5
