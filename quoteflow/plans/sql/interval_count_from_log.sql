-- Interval counts over the last published update of each window.
WITH w AS (
  SELECT symbol, startTime, count FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, startTime
                                 ORDER BY log_offset DESC, log_partition DESC) AS rn
    FROM window_count_log
  ) WHERE rn = 1
)
SELECT r.request_id, r.symbol, r.start_ms AS startTime, r.end_ms AS endTime,
       coalesce((SELECT sum(w.count) FROM w
                 WHERE w.symbol = r.symbol AND w.startTime BETWEEN r.start_ms AND r.end_ms), 0)::BIGINT AS count
FROM interval_requests r
