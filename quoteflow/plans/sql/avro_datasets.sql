-- The enriched-quote dataset: payload and current leverage per quote record.
WITH last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY log_offset DESC, log_partition DESC) AS rn
    FROM leverage_log
  ) WHERE rn = 1
), live AS (SELECT * FROM last WHERE leverage IS NOT NULL),
q AS (
  SELECT DISTINCT key, log_partition, log_offset, record_ms, symbol, tradeValue, tradeTime FROM quote_log
  WHERE key IS NOT NULL AND symbol IS NOT NULL
), e AS (
  SELECT q.*, live.leverage,
         coalesce(
           (SELECT arg_min(r.route, r.rule_order) FROM route_rules r
            WHERE r.match_symbol IS NOT NULL AND lower(r.match_symbol) = lower(q.key)
              AND length(r.match_symbol) = length(q.key)),
           (SELECT arg_min(r.route, r.rule_order) FROM route_rules r WHERE r.match_symbol IS NULL)
         ) AS route
  FROM q LEFT JOIN live ON q.key = live.key
)
SELECT symbol, tradeValue, tradeTime, leverage FROM e
