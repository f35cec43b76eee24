-- First matching rule by case-insensitive equality, else the default rule.
WITH q AS (
  SELECT DISTINCT key, log_partition, log_offset FROM quote_log
  WHERE key IS NOT NULL AND symbol IS NOT NULL
)
SELECT q.log_partition, q.log_offset, q.key,
       coalesce(
         (SELECT arg_min(r.route, r.rule_order) FROM route_rules r
          WHERE r.match_symbol IS NOT NULL AND lower(r.match_symbol) = lower(q.key)
            AND length(r.match_symbol) = length(q.key)),
         (SELECT arg_min(r.route, r.rule_order) FROM route_rules r WHERE r.match_symbol IS NULL)
       ) AS route
FROM q
