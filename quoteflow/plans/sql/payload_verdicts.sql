-- Verdict per raw request: JSON object with typed, non-null members.
WITH raw AS (
  SELECT 'quote' AS feed, request_id, received_at, body FROM quote_json
  UNION ALL
  SELECT 'leverage' AS feed, request_id, received_at, body FROM leverage_json
), parsed AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS vj FROM raw
), objects AS (
  SELECT *, CASE WHEN json_type(vj) = 'OBJECT' THEN vj END AS j FROM parsed
), judged AS (
  SELECT feed, request_id, received_at,
    j IS NOT NULL
    AND coalesce(json_type(j, '$.symbol') = 'VARCHAR', false)
    AND coalesce(
          json_type(j, CASE WHEN feed = 'quote' THEN '$.tradeValue' ELSE '$.leverage' END)
            IN ('UBIGINT', 'BIGINT', 'DOUBLE')
          OR (json_type(j, CASE WHEN feed = 'quote' THEN '$.tradeValue' ELSE '$.leverage' END) = 'VARCHAR'
              AND regexp_full_match(
                    trim(json_extract_string(j, CASE WHEN feed = 'quote' THEN '$.tradeValue' ELSE '$.leverage' END)),
                    '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')),
          false)
    AND (feed = 'leverage' OR coalesce(
          json_type(j, '$.isoDateTime') = 'VARCHAR'
          AND regexp_full_match(json_extract_string(j, '$.isoDateTime'),
                '[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?[Zz]')
          AND try_strptime(upper(substr(json_extract_string(j, '$.isoDateTime'), 1, 19)), '%Y-%m-%dT%H:%M:%S') IS NOT NULL,
          false)) AS valid
  FROM objects
)
SELECT feed, request_id, valid FROM judged
