-- The log plus the new load's audit row.
WITH judged AS (
  SELECT landing_id, source, received_at, http_status, body,
    CASE WHEN http_status IS NULL OR http_status <> 200 THEN 'status'
         WHEN body IS NULL OR NOT json_valid(body) THEN 'malformed'
         WHEN json_type(body) <> 'OBJECT' THEN 'malformed'
         WHEN coalesce(json_type(body, '$.result'), '') <> 'ARRAY' THEN 'no_result' END AS reason
  FROM payload_landings
),
good AS (SELECT * FROM judged WHERE reason IS NULL),
elems AS (
  SELECT landing_id, CAST(generate_subscripts(l, 1) - 1 AS BIGINT) AS pos, unnest(l) AS e
  FROM (SELECT landing_id, json_extract(body, '$.result[*]') AS l FROM good)
)
SELECT load_id, source, loaded_at, row_count FROM ingest_log
UNION ALL
SELECT (SELECT coalesce(max(load_id), 0) + 1 FROM ingest_log), 'catalogue feed', (SELECT max(received_at) FROM payload_landings), CAST((SELECT count(*) FROM elems) AS INTEGER)
