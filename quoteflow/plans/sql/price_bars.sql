-- Prices and quotes per key per 30 s window, late records left out.
WITH q AS (
  SELECT DISTINCT key, log_partition, log_offset, record_ms, tradeValue FROM quote_log
  WHERE key IS NOT NULL AND symbol IS NOT NULL
), s AS (
  SELECT *,
         max(record_ms) OVER (PARTITION BY log_partition ORDER BY log_offset
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time,
         record_ms - ((record_ms % 30000) + 30000) % 30000 AS startTime
  FROM q
), f AS (
  SELECT *, startTime + 30000 AS window_end,
         coalesce(startTime + 30000 <= stream_time, false) AS late
  FROM s
)
SELECT key AS symbol, startTime, startTime + 30000 AS endTime,
       arg_min(tradeValue, (record_ms, log_offset, log_partition)) FILTER (priced) AS open,
       max(tradeValue) FILTER (priced) AS high,
       min(tradeValue) FILTER (priced) AS low,
       arg_max(tradeValue, (record_ms, log_offset, log_partition)) FILTER (priced) AS close,
       count(*)::BIGINT AS count
FROM (SELECT *, tradeValue IS NOT NULL AND NOT isnan(tradeValue) AS priced FROM f)
WHERE NOT late GROUP BY key, startTime
