-- Landings, good landings and records per source and day.
WITH judged AS (
  SELECT landing_id, source, received_at, http_status, body,
    CASE WHEN http_status IS NULL OR http_status <> 200 THEN 'status'
         WHEN body IS NULL OR NOT json_valid(body) THEN 'malformed'
         WHEN json_type(body) <> 'OBJECT' THEN 'malformed'
         WHEN coalesce(json_type(body, '$.result'), '') <> 'ARRAY' THEN 'no_result' END AS reason
  FROM payload_landings
),
good AS (SELECT * FROM judged WHERE reason IS NULL)
SELECT source, CAST(timezone('UTC', received_at) AS DATE) AS day, CAST(count(*) AS BIGINT) AS landings,
  CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS good_landings,
  CAST(coalesce(sum(CASE WHEN reason IS NULL THEN json_array_length(body, '$.result') ELSE 0 END), 0) AS BIGINT) AS records
FROM judged GROUP BY source, day
