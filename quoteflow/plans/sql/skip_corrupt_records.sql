-- Requests whose body is not a well-formed JSON object.
WITH raw AS (
  SELECT 'quote' AS feed, request_id, received_at, body FROM quote_json
  UNION ALL
  SELECT 'leverage' AS feed, request_id, received_at, body FROM leverage_json
)
SELECT feed, request_id, received_at, body FROM raw
WHERE coalesce(json_type(CASE WHEN json_valid(body) THEN body END) <> 'OBJECT', true)
