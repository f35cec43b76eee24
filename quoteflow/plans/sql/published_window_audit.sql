-- Windows whose last published count differs from a recount.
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
), r AS (
  SELECT key AS symbol, startTime, count(*)::BIGINT AS recounted
  FROM f WHERE NOT late GROUP BY key, startTime
), p AS (
  SELECT symbol, startTime, count AS published FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, startTime
                                 ORDER BY log_offset DESC, log_partition DESC) AS rn
    FROM window_count_log
  ) WHERE rn = 1
)
SELECT symbol, startTime, published, recounted FROM p FULL JOIN r USING (symbol, startTime)
WHERE published IS DISTINCT FROM recounted
