-- Quote records: keyed, with payload, each record once.
SELECT DISTINCT key, log_partition, log_offset, record_ms, symbol, tradeValue, tradeTime
FROM quote_log
WHERE key IS NOT NULL AND symbol IS NOT NULL
