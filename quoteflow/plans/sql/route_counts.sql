-- Quote records per route, every rule's route listed.
WITH q AS (
  SELECT DISTINCT key, log_partition, log_offset FROM quote_log
  WHERE key IS NOT NULL AND symbol IS NOT NULL
), routed AS (
  SELECT coalesce(
           (SELECT arg_min(r.route, r.rule_order) FROM route_rules r
            WHERE r.match_symbol IS NOT NULL AND lower(r.match_symbol) = lower(q.key)
              AND length(r.match_symbol) = length(q.key)),
           (SELECT arg_min(r.route, r.rule_order) FROM route_rules r WHERE r.match_symbol IS NULL)
         ) AS route
  FROM q
)
SELECT n.route, coalesce(c.quotes, 0)::BIGINT AS quotes
FROM (SELECT DISTINCT route FROM route_rules) n
LEFT JOIN (SELECT route, count(*) AS quotes FROM routed GROUP BY route) c USING (route)
