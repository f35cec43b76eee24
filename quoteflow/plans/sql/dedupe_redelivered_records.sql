-- Each (log_partition, log_offset) once; copies are identical rows.
SELECT DISTINCT key, log_partition, log_offset, record_ms, symbol, tradeValue, tradeTime
FROM quote_log
