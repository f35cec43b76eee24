-- 200 with {symbol, leverage} for lookups of live keys, else 204 and no body.
WITH last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY log_offset DESC, log_partition DESC) AS rn
    FROM leverage_log
  ) WHERE rn = 1
), live AS (SELECT * FROM last WHERE leverage IS NOT NULL)
SELECT k.lookup_id,
       CASE WHEN live.key IS NULL THEN 204 ELSE 200 END AS status,
       CASE WHEN live.key IS NOT NULL
            THEN json_object('symbol', live.symbol, 'leverage', live.leverage)::VARCHAR END AS body
FROM leverage_lookups k LEFT JOIN live ON k.symbol = live.key
