-- Live leverage per key: the last record unless it is a tombstone.
WITH last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY log_offset DESC, log_partition DESC) AS rn
    FROM leverage_log
  ) WHERE rn = 1
), live AS (SELECT * FROM last WHERE leverage IS NOT NULL)
SELECT key AS symbol, leverage, log_offset, record_ms FROM live
