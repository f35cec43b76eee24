-- Windows of each request's symbol starting in its range, oldest first.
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
), w AS (
  SELECT key AS symbol, startTime, count(*)::BIGINT AS count FROM f WHERE NOT late GROUP BY key, startTime
)
SELECT r.request_id, w.startTime, w.startTime + 30000 AS endTime, w.count
FROM interval_requests r JOIN w ON w.symbol = r.symbol AND w.startTime BETWEEN r.start_ms AND r.end_ms
ORDER BY r.request_id, w.startTime
