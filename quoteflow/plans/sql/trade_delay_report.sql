-- Per key and UTC day of record time: how far record times lie behind trade times.
WITH q AS (
  SELECT DISTINCT key, log_partition, log_offset, record_ms, tradeTime FROM quote_log
  WHERE key IS NOT NULL AND symbol IS NOT NULL
), d AS (
  SELECT key, make_timestamp(record_ms * 1000)::DATE AS day, record_ms - tradeTime AS delay,
         floor(record_ms / 30000) <> floor(tradeTime / 30000) AS moved
  FROM q
)
SELECT key, day, count(*)::BIGINT AS quotes, count(delay)::BIGINT AS timed,
       coalesce(sum(moved::INT), 0)::BIGINT AS moved,
       quantile_disc(delay, 0.5)::BIGINT AS median_delay_ms,
       quantile_disc(delay, 0.99)::BIGINT AS p99_delay_ms,
       max(delay)::BIGINT AS max_delay_ms
FROM d GROUP BY key, day
