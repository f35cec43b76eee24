-- Windows kept by a store holding 30 s behind its partition's stream time.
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
  SELECT key, startTime, max(log_partition) AS log_partition, count(*)::BIGINT AS count
  FROM f WHERE NOT late GROUP BY key, startTime
), p AS (
  SELECT log_partition, max(record_ms) AS st FROM q GROUP BY log_partition
)
SELECT w.key AS symbol, w.startTime, w.startTime + 30000 AS endTime, w.count
FROM w JOIN p USING (log_partition)
WHERE w.startTime > p.st - 30000
