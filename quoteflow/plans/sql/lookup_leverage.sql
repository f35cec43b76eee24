-- Lookups of live keys, matched exactly.
WITH last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY log_offset DESC, log_partition DESC) AS rn
    FROM leverage_log
  ) WHERE rn = 1
), live AS (SELECT * FROM last WHERE leverage IS NOT NULL)
SELECT k.lookup_id, live.symbol, live.leverage FROM leverage_lookups k JOIN live ON k.symbol = live.key
