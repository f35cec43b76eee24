-- Quote records with the leverage in force at their record time.
WITH q AS (
  SELECT DISTINCT key, log_partition, log_offset, record_ms, symbol, tradeValue, tradeTime FROM quote_log
  WHERE key IS NOT NULL AND symbol IS NOT NULL
), l AS (
  SELECT key, record_ms, leverage FROM (
    SELECT *, row_number() OVER (PARTITION BY key, record_ms
                                 ORDER BY log_offset DESC, log_partition DESC) AS rn
    FROM leverage_log WHERE key IS NOT NULL
  ) WHERE rn = 1
)
SELECT q.key, q.log_partition, q.log_offset, q.symbol, q.tradeValue, q.tradeTime, l.leverage
FROM q ASOF LEFT JOIN l ON q.key = l.key AND q.record_ms >= l.record_ms
