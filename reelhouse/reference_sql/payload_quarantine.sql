-- Landings that are not good, with the reason.
WITH judged AS (
  SELECT landing_id, source, received_at, http_status, body,
    CASE WHEN http_status IS NULL OR http_status <> 200 THEN 'status'
         WHEN body IS NULL OR NOT json_valid(body) THEN 'malformed'
         WHEN json_type(body) <> 'OBJECT' THEN 'malformed'
         WHEN coalesce(json_type(body, '$.result'), '') <> 'ARRAY' THEN 'no_result' END AS reason
  FROM payload_landings
),
good AS (SELECT * FROM judged WHERE reason IS NULL)
SELECT landing_id, source, received_at, reason FROM judged WHERE reason IS NOT NULL
