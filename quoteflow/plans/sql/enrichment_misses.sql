-- Keys with quote records and no current leverage.
WITH last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY log_offset DESC, log_partition DESC) AS rn
    FROM leverage_log
  ) WHERE rn = 1
), live AS (SELECT * FROM last WHERE leverage IS NOT NULL), q AS (
  SELECT DISTINCT key, log_partition, log_offset FROM quote_log
  WHERE key IS NOT NULL AND symbol IS NOT NULL
)
SELECT q.key, count(*)::BIGINT AS quotes FROM q
WHERE NOT EXISTS (SELECT 1 FROM live WHERE live.key = q.key)
GROUP BY q.key
