-- Last record per key, tombstones kept.
SELECT key, log_partition, log_offset, record_ms, symbol, leverage FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY log_offset DESC, log_partition DESC) AS rn
  FROM leverage_log
) WHERE rn = 1
