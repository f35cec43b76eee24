-- Quotes per key per one-hour window, late records left out.
WITH q AS (
  SELECT DISTINCT key, log_partition, log_offset, record_ms FROM quote_log
  WHERE key IS NOT NULL AND symbol IS NOT NULL
), s AS (
  SELECT *,
         max(record_ms) OVER (PARTITION BY log_partition ORDER BY log_offset
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time,
         record_ms - ((record_ms % 3600000) + 3600000) % 3600000 AS startTime
  FROM q
), f AS (
  SELECT *, startTime + 3600000 AS window_end,
         coalesce(startTime + 3600000 <= stream_time, false) AS late
  FROM s
)
SELECT key AS symbol, startTime, startTime + 3600000 AS endTime, count(*)::BIGINT AS count
FROM f WHERE NOT late GROUP BY key, startTime
