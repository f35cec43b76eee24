-- Records whose window was still open when they arrived.
WITH q AS (
  SELECT DISTINCT key, log_partition, log_offset, record_ms FROM quote_log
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
SELECT key, log_partition, log_offset, record_ms, startTime FROM f WHERE NOT late
