-- Trailing N-minute counts from whole 30 s windows, with a JSON answer body.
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
), r AS (
  SELECT request_id, symbol, as_of - to_microseconds(past_minutes::BIGINT * 60000000) AS start_ts, as_of AS end_ts
  FROM trailing_requests WHERE past_minutes IS NOT NULL AND past_minutes >= 0
), b AS (
  SELECT *, (epoch_us(start_ts) - ((epoch_us(start_ts) % 1000) + 1000) % 1000) // 1000 AS start_ms,
            (epoch_us(end_ts) - ((epoch_us(end_ts) % 1000) + 1000) % 1000) // 1000 AS end_ms
  FROM r
)
SELECT request_id, symbol, count, start, "end",
       json_object('symbol', symbol, 'count', count,
                   'start', strftime(start, '%Y-%m-%dT%H:%M:%S.%fZ'),
                   'end', strftime("end", '%Y-%m-%dT%H:%M:%S.%fZ'))::VARCHAR AS body
FROM (
  SELECT b.request_id, b.symbol,
         coalesce((SELECT sum(w.count) FROM w
                   WHERE w.symbol = b.symbol AND w.startTime BETWEEN b.start_ms AND b.end_ms), 0)::BIGINT AS count,
         b.start_ts AS start, b.end_ts AS "end"
  FROM b
)
