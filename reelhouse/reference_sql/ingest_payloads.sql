-- One raw row per result element of each good landing.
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
),
recs AS (
  SELECT landing_id, pos,
    json_extract_string(e, '$."rank"') AS "rank",
    json_extract_string(e, '$."Series_Title"') AS "Series_Title",
    json_extract_string(e, '$."Released_Year"') AS "Released_Year",
    json_extract_string(e, '$."Poster_Link"') AS "Poster_Link",
    json_extract_string(e, '$."Certificate"') AS "Certificate",
    json_extract_string(e, '$."Runtime"') AS "Runtime",
    json_extract_string(e, '$."Genre"') AS "Genre",
    json_extract_string(e, '$."Viewer_Rating"') AS "Viewer_Rating",
    json_extract_string(e, '$."Overview"') AS "Overview",
    json_extract_string(e, '$."Meta_score"') AS "Meta_score",
    json_extract_string(e, '$."Director"') AS "Director",
    json_extract_string(e, '$."Star1"') AS "Star1",
    json_extract_string(e, '$."Star2"') AS "Star2",
    json_extract_string(e, '$."Star3"') AS "Star3",
    json_extract_string(e, '$."Star4"') AS "Star4",
    json_extract_string(e, '$."No_of_Votes"') AS "No_of_Votes",
    json_extract_string(e, '$."Gross"') AS "Gross"
  FROM elems
)
SELECT * FROM recs
