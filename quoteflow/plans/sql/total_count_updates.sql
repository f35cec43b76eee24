-- Running total per key in log order.
WITH q AS (
  SELECT DISTINCT key, log_partition, log_offset FROM quote_log
  WHERE key IS NOT NULL AND symbol IS NOT NULL
)
SELECT key, log_partition, log_offset,
       count(*) OVER (PARTITION BY key ORDER BY log_offset, log_partition
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS count
FROM q
