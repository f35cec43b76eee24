-- Per log partition and hour of record time: quotes, late quotes, largest lag.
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
  SELECT *, coalesce(startTime + 30000 <= stream_time, false) AS late FROM s
)
SELECT log_partition,
       record_ms - ((record_ms % 3600000) + 3600000) % 3600000 AS hour_start,
       count(*)::BIGINT AS quotes,
       sum(CASE WHEN late THEN 1 ELSE 0 END)::BIGINT AS late,
       max(CASE WHEN late THEN stream_time - record_ms END) AS max_late_lag_ms
FROM f GROUP BY ALL
