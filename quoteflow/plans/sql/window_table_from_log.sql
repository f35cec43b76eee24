-- Last cumulative update per (symbol, startTime).
SELECT symbol, startTime, endTime, count FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, startTime
                               ORDER BY log_offset DESC, log_partition DESC) AS rn
  FROM window_count_log
) WHERE rn = 1
