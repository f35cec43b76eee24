-- Periods of leverage per symbol; tombstones end them.
WITH l AS (
  SELECT key, record_ms, leverage FROM (
    SELECT *, row_number() OVER (PARTITION BY key, record_ms
                                 ORDER BY log_offset DESC, log_partition DESC) AS rn
    FROM leverage_log WHERE key IS NOT NULL
  ) WHERE rn = 1
), p AS (
  SELECT *, lead(record_ms) OVER (PARTITION BY key ORDER BY record_ms) AS valid_to FROM l
)
SELECT key AS symbol, leverage, record_ms AS valid_from, valid_to FROM p WHERE leverage IS NOT NULL
