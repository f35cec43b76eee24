-- Quote records with their key's current leverage.
WITH last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY log_offset DESC, log_partition DESC) AS rn
    FROM leverage_log
  ) WHERE rn = 1
), live AS (SELECT * FROM last WHERE leverage IS NOT NULL), q AS (
  SELECT DISTINCT key, log_partition, log_offset, symbol, tradeValue, tradeTime FROM quote_log
  WHERE key IS NOT NULL AND symbol IS NOT NULL
)
SELECT q.key, q.log_partition, q.log_offset, q.symbol, q.tradeValue, q.tradeTime, live.leverage
FROM q LEFT JOIN live ON q.key = live.key
