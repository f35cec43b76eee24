-- Quote records per key, late ones included.
WITH q AS (
  SELECT DISTINCT key, log_partition, log_offset FROM quote_log
  WHERE key IS NOT NULL AND symbol IS NOT NULL
)
SELECT key, count(*)::BIGINT AS count FROM q GROUP BY key
