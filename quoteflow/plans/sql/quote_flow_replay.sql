-- Quote records with the leverage in force at their record time and a route.
WITH q AS (
  SELECT DISTINCT key, log_partition, log_offset, record_ms, symbol, tradeValue, tradeTime FROM quote_log
  WHERE key IS NOT NULL AND symbol IS NOT NULL
), l AS (
  SELECT key, record_ms, leverage FROM (
    SELECT *, row_number() OVER (PARTITION BY key, record_ms
                                 ORDER BY log_offset DESC, log_partition DESC) AS rn
    FROM leverage_log WHERE key IS NOT NULL
  ) WHERE rn = 1
), e AS (
  SELECT q.*, l.leverage FROM q ASOF LEFT JOIN l ON q.key = l.key AND q.record_ms >= l.record_ms
)
SELECT e.key, e.log_partition, e.log_offset, e.record_ms, e.symbol, e.tradeValue, e.tradeTime, e.leverage,
       coalesce(
         (SELECT arg_min(r.route, r.rule_order) FROM route_rules r
          WHERE r.match_symbol IS NOT NULL AND lower(r.match_symbol) = lower(e.key)
            AND length(r.match_symbol) = length(e.key)),
         (SELECT arg_min(r.route, r.rule_order) FROM route_rules r WHERE r.match_symbol IS NULL)
       ) AS route
FROM e
