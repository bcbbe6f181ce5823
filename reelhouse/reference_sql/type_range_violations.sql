-- Parsed values that do not fit their silver types.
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
, wide AS (
  SELECT landing_id, pos,
    TRY_CAST("rank" AS BIGINT) AS "rank",
    (CASE WHEN TRY_CAST(trim("Released_Year") AS DOUBLE) = floor(TRY_CAST(trim("Released_Year") AS DOUBLE)) AND abs(TRY_CAST(trim("Released_Year") AS DOUBLE)) < 9.2e18 THEN CAST(TRY_CAST(trim("Released_Year") AS DOUBLE) AS BIGINT) END) AS released_year,
    TRY_CAST(split_part("Runtime", ' ', 1) AS BIGINT) AS runtime_minutes,
    (CASE WHEN TRY_CAST(trim("Meta_score") AS DOUBLE) = floor(TRY_CAST(trim("Meta_score") AS DOUBLE)) AND abs(TRY_CAST(trim("Meta_score") AS DOUBLE)) < 9.2e18 THEN CAST(TRY_CAST(trim("Meta_score") AS DOUBLE) AS BIGINT) END) AS meta_score,
    (CASE WHEN TRY_CAST(trim("No_of_Votes") AS DOUBLE) = floor(TRY_CAST(trim("No_of_Votes") AS DOUBLE)) AND abs(TRY_CAST(trim("No_of_Votes") AS DOUBLE)) < 9.2e18 THEN CAST(TRY_CAST(trim("No_of_Votes") AS DOUBLE) AS BIGINT) END) AS no_of_votes,
    TRY_CAST(replace("Gross", ',', '') AS BIGINT) AS gross_revenue_usd,
    TRY_CAST(trim("Viewer_Rating") AS DECIMAL(38,18)) AS viewer_rating
  FROM recs
)
SELECT landing_id, pos, 'rank' AS column_name, CAST("rank" AS VARCHAR) AS value FROM wide WHERE "rank" NOT BETWEEN -2147483648 AND 2147483647
UNION ALL SELECT landing_id, pos, 'released_year' AS column_name, CAST(released_year AS VARCHAR) AS value FROM wide WHERE released_year NOT BETWEEN -2147483648 AND 2147483647
UNION ALL SELECT landing_id, pos, 'runtime_minutes' AS column_name, CAST(runtime_minutes AS VARCHAR) AS value FROM wide WHERE runtime_minutes NOT BETWEEN -2147483648 AND 2147483647
UNION ALL SELECT landing_id, pos, 'meta_score' AS column_name, CAST(meta_score AS VARCHAR) AS value FROM wide WHERE meta_score NOT BETWEEN -2147483648 AND 2147483647
UNION ALL SELECT landing_id, pos, 'no_of_votes' AS column_name, CAST(no_of_votes AS VARCHAR) AS value FROM wide WHERE no_of_votes NOT BETWEEN -2147483648 AND 2147483647
UNION ALL SELECT landing_id, pos, 'gross_revenue_usd' AS column_name, CAST(gross_revenue_usd AS VARCHAR) AS value FROM wide WHERE gross_revenue_usd NOT BETWEEN -2147483648 AND 2147483647
UNION ALL SELECT landing_id, pos, 'viewer_rating', regexp_replace(regexp_replace(CAST(viewer_rating AS VARCHAR), '(\.\d*?)0+$', '\1'), '\.$', '') FROM wide WHERE abs(viewer_rating) >= 10
