-- JSON value kinds per record field.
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
, kinds AS (
  SELECT k AS field,
    CASE json_type(e, '$."' || k || '"') WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
      WHEN 'DOUBLE' THEN 'number' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object'
      WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS kind
  FROM (SELECT e, unnest(json_keys(e)) AS k FROM elems)
  UNION ALL
  SELECT f.field, 'missing' FROM elems, (VALUES ('rank'), ('Series_Title'), ('Released_Year'), ('Poster_Link'), ('Certificate'), ('Runtime'), ('Genre'), ('Viewer_Rating'), ('Overview'), ('Meta_score'), ('Director'), ('Star1'), ('Star2'), ('Star3'), ('Star4'), ('No_of_Votes'), ('Gross')) f(field)
  WHERE NOT list_contains(json_keys(elems.e), f.field)
)
SELECT field, kind, CAST(count(*) AS BIGINT) AS records FROM kinds GROUP BY field, kind
