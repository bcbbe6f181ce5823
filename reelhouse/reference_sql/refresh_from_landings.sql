-- Row counts of every layer built from the landings; no rows when a landed
-- record fails a strict parser (runtime, revenue, rank, rating range).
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
),
failures AS (
  SELECT 1 FROM recs
  WHERE ("Runtime" IS NOT NULL AND TRY_CAST(split_part("Runtime", ' ', 1) AS INTEGER) IS NULL)
     OR ("Gross" IS NOT NULL AND TRY_CAST(replace("Gross", ',', '') AS INTEGER) IS NULL)
     OR ("rank" IS NOT NULL AND TRY_CAST("rank" AS INTEGER) IS NULL)
     OR abs(ROUND(TRY_CAST(trim("Viewer_Rating") AS DOUBLE), 1)) >= 10
),
media_records AS (SELECT landing_id AS load_id, pos, struct_pack("rank" := "rank", "Series_Title" := "Series_Title", "Released_Year" := "Released_Year", "Poster_Link" := "Poster_Link", "Certificate" := "Certificate", "Runtime" := "Runtime", "Genre" := "Genre", "Viewer_Rating" := "Viewer_Rating", "Overview" := "Overview", "Meta_score" := "Meta_score", "Director" := "Director", "Star1" := "Star1", "Star2" := "Star2", "Star3" := "Star3", "Star4" := "Star4", "No_of_Votes" := "No_of_Votes", "Gross" := "Gross") AS result FROM recs
  WHERE NOT EXISTS (SELECT 1 FROM failures)),
counts AS (
SELECT 'bronze' AS layer, 'raw_ranked_media_data' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM recs) AS row_count
UNION ALL
SELECT 'bronze', 'ingestion_metadata', (SELECT CAST(count(*) + 1 AS BIGINT) FROM ingest_log)
UNION ALL
SELECT 'silver' AS layer, 'directors' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM (
WITH flat AS (
  SELECT load_id, pos,
    result['rank'] AS "rank",
    result['Series_Title'] AS "Series_Title",
    result['Released_Year'] AS "Released_Year",
    result['Poster_Link'] AS "Poster_Link",
    result['Certificate'] AS "Certificate",
    result['Runtime'] AS "Runtime",
    result['Genre'] AS "Genre",
    result['Viewer_Rating'] AS "Viewer_Rating",
    result['Overview'] AS "Overview",
    result['Meta_score'] AS "Meta_score",
    result['Director'] AS "Director",
    result['Star1'] AS "Star1",
    result['Star2'] AS "Star2",
    result['Star3'] AS "Star3",
    result['Star4'] AS "Star4",
    result['No_of_Votes'] AS "No_of_Votes",
    result['Gross'] AS "Gross"
  FROM media_records
),
dirs AS (
  SELECT CAST(row_number() OVER (ORDER BY load_id, pos) AS INTEGER) AS id, director
  FROM (
    SELECT director, load_id, pos, row_number() OVER (PARTITION BY director ORDER BY load_id, pos) AS rn
    FROM (SELECT load_id, pos, "Director" AS director FROM flat) WHERE director IS NOT NULL
  ) WHERE rn = 1
)
SELECT * FROM dirs
) AS q) AS row_count
UNION ALL
SELECT 'silver' AS layer, 'certificates' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM (
WITH flat AS (
  SELECT load_id, pos,
    result['rank'] AS "rank",
    result['Series_Title'] AS "Series_Title",
    result['Released_Year'] AS "Released_Year",
    result['Poster_Link'] AS "Poster_Link",
    result['Certificate'] AS "Certificate",
    result['Runtime'] AS "Runtime",
    result['Genre'] AS "Genre",
    result['Viewer_Rating'] AS "Viewer_Rating",
    result['Overview'] AS "Overview",
    result['Meta_score'] AS "Meta_score",
    result['Director'] AS "Director",
    result['Star1'] AS "Star1",
    result['Star2'] AS "Star2",
    result['Star3'] AS "Star3",
    result['Star4'] AS "Star4",
    result['No_of_Votes'] AS "No_of_Votes",
    result['Gross'] AS "Gross"
  FROM media_records
),
certs AS (
  SELECT CAST(row_number() OVER (ORDER BY load_id, pos) AS INTEGER) AS id, certificate
  FROM (
    SELECT certificate, load_id, pos, row_number() OVER (PARTITION BY certificate ORDER BY load_id, pos) AS rn
    FROM (SELECT load_id, pos, "Certificate" AS certificate FROM flat) WHERE certificate IS NOT NULL
  ) WHERE rn = 1
)
SELECT * FROM certs
) AS q) AS row_count
UNION ALL
SELECT 'silver' AS layer, 'stars' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM (
WITH flat AS (
  SELECT load_id, pos,
    result['rank'] AS "rank",
    result['Series_Title'] AS "Series_Title",
    result['Released_Year'] AS "Released_Year",
    result['Poster_Link'] AS "Poster_Link",
    result['Certificate'] AS "Certificate",
    result['Runtime'] AS "Runtime",
    result['Genre'] AS "Genre",
    result['Viewer_Rating'] AS "Viewer_Rating",
    result['Overview'] AS "Overview",
    result['Meta_score'] AS "Meta_score",
    result['Director'] AS "Director",
    result['Star1'] AS "Star1",
    result['Star2'] AS "Star2",
    result['Star3'] AS "Star3",
    result['Star4'] AS "Star4",
    result['No_of_Votes'] AS "No_of_Votes",
    result['Gross'] AS "Gross"
  FROM media_records
),
slots AS (
  SELECT load_id, pos, 1 AS slot, "Star1" AS star FROM flat WHERE "Star1" IS NOT NULL
  UNION ALL SELECT load_id, pos, 2 AS slot, "Star2" AS star FROM flat WHERE "Star2" IS NOT NULL
  UNION ALL SELECT load_id, pos, 3 AS slot, "Star3" AS star FROM flat WHERE "Star3" IS NOT NULL
  UNION ALL SELECT load_id, pos, 4 AS slot, "Star4" AS star FROM flat WHERE "Star4" IS NOT NULL
),
stars AS (
  SELECT CAST(row_number() OVER (ORDER BY slot, load_id, pos) AS INTEGER) AS id, star
  FROM (
    SELECT star, slot, load_id, pos, row_number() OVER (PARTITION BY star ORDER BY slot, load_id, pos) AS rn
    FROM slots WHERE star IS NOT NULL
  ) WHERE rn = 1
)
SELECT * FROM stars
) AS q) AS row_count
UNION ALL
SELECT 'silver' AS layer, 'genres' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM (
WITH flat AS (
  SELECT load_id, pos,
    result['rank'] AS "rank",
    result['Series_Title'] AS "Series_Title",
    result['Released_Year'] AS "Released_Year",
    result['Poster_Link'] AS "Poster_Link",
    result['Certificate'] AS "Certificate",
    result['Runtime'] AS "Runtime",
    result['Genre'] AS "Genre",
    result['Viewer_Rating'] AS "Viewer_Rating",
    result['Overview'] AS "Overview",
    result['Meta_score'] AS "Meta_score",
    result['Director'] AS "Director",
    result['Star1'] AS "Star1",
    result['Star2'] AS "Star2",
    result['Star3'] AS "Star3",
    result['Star4'] AS "Star4",
    result['No_of_Votes'] AS "No_of_Votes",
    result['Gross'] AS "Gross"
  FROM media_records
),
items AS (
  SELECT load_id, pos, CAST(generate_subscripts(l, 1) - 1 AS INTEGER) AS item_index, unnest(l) AS genre
  FROM (SELECT load_id, pos, string_split("Genre", ', ') AS l FROM flat WHERE "Genre" IS NOT NULL)
),
genres AS (
  SELECT CAST(row_number() OVER (ORDER BY load_id, pos, item_index) AS INTEGER) AS id, genre
  FROM (
    SELECT genre, load_id, pos, item_index, row_number() OVER (PARTITION BY genre ORDER BY load_id, pos, item_index) AS rn
    FROM items WHERE genre IS NOT NULL
  ) WHERE rn = 1
)
SELECT * FROM genres
) AS q) AS row_count
UNION ALL
SELECT 'silver' AS layer, 'ranked_media' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM (
WITH flat AS (
  SELECT load_id, pos,
    result['rank'] AS "rank",
    result['Series_Title'] AS "Series_Title",
    result['Released_Year'] AS "Released_Year",
    result['Poster_Link'] AS "Poster_Link",
    result['Certificate'] AS "Certificate",
    result['Runtime'] AS "Runtime",
    result['Genre'] AS "Genre",
    result['Viewer_Rating'] AS "Viewer_Rating",
    result['Overview'] AS "Overview",
    result['Meta_score'] AS "Meta_score",
    result['Director'] AS "Director",
    result['Star1'] AS "Star1",
    result['Star2'] AS "Star2",
    result['Star3'] AS "Star3",
    result['Star4'] AS "Star4",
    result['No_of_Votes'] AS "No_of_Votes",
    result['Gross'] AS "Gross"
  FROM media_records
),
numbered AS (
  SELECT *, CAST(row_number() OVER (ORDER BY load_id, pos) AS INTEGER) AS id FROM flat
),
parsed AS (
  SELECT id,
    CAST("rank" AS INTEGER) AS "rank",
    "Series_Title" AS title,
    (CASE WHEN TRY_CAST(trim("Released_Year") AS DOUBLE) = floor(TRY_CAST(trim("Released_Year") AS DOUBLE)) AND TRY_CAST(trim("Released_Year") AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(trim("Released_Year") AS DOUBLE) AS INTEGER) END) AS released_year,
    "Poster_Link" AS poster_link,
    "Certificate" AS certificate,
    CAST(split_part("Runtime", ' ', 1) AS INTEGER) AS runtime_minutes,
    CAST(ROUND(CASE WHEN NOT isnan(TRY_CAST(trim("Viewer_Rating") AS DOUBLE)) THEN TRY_CAST(trim("Viewer_Rating") AS DOUBLE) END, 1) AS DECIMAL(2,1)) AS viewer_rating,
    "Overview" AS overview,
    (CASE WHEN TRY_CAST(trim("Meta_score") AS DOUBLE) = floor(TRY_CAST(trim("Meta_score") AS DOUBLE)) AND TRY_CAST(trim("Meta_score") AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(trim("Meta_score") AS DOUBLE) AS INTEGER) END) AS meta_score,
    "Director" AS director,
    (CASE WHEN TRY_CAST(trim("No_of_Votes") AS DOUBLE) = floor(TRY_CAST(trim("No_of_Votes") AS DOUBLE)) AND TRY_CAST(trim("No_of_Votes") AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(trim("No_of_Votes") AS DOUBLE) AS INTEGER) END) AS no_of_votes,
    CAST(replace("Gross", ',', '') AS INTEGER) AS gross_revenue_usd
  FROM numbered
),
dirs AS (
  SELECT CAST(row_number() OVER (ORDER BY load_id, pos) AS INTEGER) AS id, director
  FROM (
    SELECT director, load_id, pos, row_number() OVER (PARTITION BY director ORDER BY load_id, pos) AS rn
    FROM (SELECT load_id, pos, "Director" AS director FROM flat) WHERE director IS NOT NULL
  ) WHERE rn = 1
),
certs AS (
  SELECT CAST(row_number() OVER (ORDER BY load_id, pos) AS INTEGER) AS id, certificate
  FROM (
    SELECT certificate, load_id, pos, row_number() OVER (PARTITION BY certificate ORDER BY load_id, pos) AS rn
    FROM (SELECT load_id, pos, "Certificate" AS certificate FROM flat) WHERE certificate IS NOT NULL
  ) WHERE rn = 1
),
fact AS (
  SELECT p.id, p."rank", p.title, p.released_year, p.poster_link, c.id AS certificate_id, p.runtime_minutes,
    p.viewer_rating, p.overview, p.meta_score, d.id AS director_id, p.no_of_votes, p.gross_revenue_usd
  FROM parsed p LEFT JOIN certs c ON p.certificate = c.certificate LEFT JOIN dirs d ON p.director = d.director
)
SELECT * FROM fact
) AS q) AS row_count
UNION ALL
SELECT 'silver' AS layer, 'media_stars' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM (
WITH flat AS (
  SELECT load_id, pos,
    result['rank'] AS "rank",
    result['Series_Title'] AS "Series_Title",
    result['Released_Year'] AS "Released_Year",
    result['Poster_Link'] AS "Poster_Link",
    result['Certificate'] AS "Certificate",
    result['Runtime'] AS "Runtime",
    result['Genre'] AS "Genre",
    result['Viewer_Rating'] AS "Viewer_Rating",
    result['Overview'] AS "Overview",
    result['Meta_score'] AS "Meta_score",
    result['Director'] AS "Director",
    result['Star1'] AS "Star1",
    result['Star2'] AS "Star2",
    result['Star3'] AS "Star3",
    result['Star4'] AS "Star4",
    result['No_of_Votes'] AS "No_of_Votes",
    result['Gross'] AS "Gross"
  FROM media_records
),
numbered AS (
  SELECT *, CAST(row_number() OVER (ORDER BY load_id, pos) AS INTEGER) AS id FROM flat
),
slots AS (
  SELECT load_id, pos, 1 AS slot, "Star1" AS star FROM flat WHERE "Star1" IS NOT NULL
  UNION ALL SELECT load_id, pos, 2 AS slot, "Star2" AS star FROM flat WHERE "Star2" IS NOT NULL
  UNION ALL SELECT load_id, pos, 3 AS slot, "Star3" AS star FROM flat WHERE "Star3" IS NOT NULL
  UNION ALL SELECT load_id, pos, 4 AS slot, "Star4" AS star FROM flat WHERE "Star4" IS NOT NULL
),
stars AS (
  SELECT CAST(row_number() OVER (ORDER BY slot, load_id, pos) AS INTEGER) AS id, star
  FROM (
    SELECT star, slot, load_id, pos, row_number() OVER (PARTITION BY star ORDER BY slot, load_id, pos) AS rn
    FROM slots WHERE star IS NOT NULL
  ) WHERE rn = 1
),
media_stars AS (
  SELECT DISTINCT n.id AS media_id, s.id AS star_id FROM (
    SELECT id, "Star1" AS star FROM numbered WHERE "Star1" IS NOT NULL
    UNION ALL SELECT id, "Star2" AS star FROM numbered WHERE "Star2" IS NOT NULL
    UNION ALL SELECT id, "Star3" AS star FROM numbered WHERE "Star3" IS NOT NULL
    UNION ALL SELECT id, "Star4" AS star FROM numbered WHERE "Star4" IS NOT NULL
  ) n JOIN stars s ON n.star = s.star
)
SELECT * FROM media_stars
) AS q) AS row_count
UNION ALL
SELECT 'silver' AS layer, 'media_genres' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM (
WITH flat AS (
  SELECT load_id, pos,
    result['rank'] AS "rank",
    result['Series_Title'] AS "Series_Title",
    result['Released_Year'] AS "Released_Year",
    result['Poster_Link'] AS "Poster_Link",
    result['Certificate'] AS "Certificate",
    result['Runtime'] AS "Runtime",
    result['Genre'] AS "Genre",
    result['Viewer_Rating'] AS "Viewer_Rating",
    result['Overview'] AS "Overview",
    result['Meta_score'] AS "Meta_score",
    result['Director'] AS "Director",
    result['Star1'] AS "Star1",
    result['Star2'] AS "Star2",
    result['Star3'] AS "Star3",
    result['Star4'] AS "Star4",
    result['No_of_Votes'] AS "No_of_Votes",
    result['Gross'] AS "Gross"
  FROM media_records
),
numbered AS (
  SELECT *, CAST(row_number() OVER (ORDER BY load_id, pos) AS INTEGER) AS id FROM flat
),
items AS (
  SELECT load_id, pos, CAST(generate_subscripts(l, 1) - 1 AS INTEGER) AS item_index, unnest(l) AS genre
  FROM (SELECT load_id, pos, string_split("Genre", ', ') AS l FROM flat WHERE "Genre" IS NOT NULL)
),
genres AS (
  SELECT CAST(row_number() OVER (ORDER BY load_id, pos, item_index) AS INTEGER) AS id, genre
  FROM (
    SELECT genre, load_id, pos, item_index, row_number() OVER (PARTITION BY genre ORDER BY load_id, pos, item_index) AS rn
    FROM items WHERE genre IS NOT NULL
  ) WHERE rn = 1
),
media_genres AS (
  SELECT DISTINCT n.id AS media_id, g.id AS genre_id
  FROM (SELECT id, unnest(string_split("Genre", ', ')) AS genre FROM numbered WHERE "Genre" IS NOT NULL) n
  JOIN genres g ON n.genre = g.genre
)
SELECT * FROM media_genres
) AS q) AS row_count
UNION ALL
SELECT 'gold' AS layer, 'media_flat_mart' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM (
WITH flat AS (
  SELECT load_id, pos,
    result['rank'] AS "rank",
    result['Series_Title'] AS "Series_Title",
    result['Released_Year'] AS "Released_Year",
    result['Poster_Link'] AS "Poster_Link",
    result['Certificate'] AS "Certificate",
    result['Runtime'] AS "Runtime",
    result['Genre'] AS "Genre",
    result['Viewer_Rating'] AS "Viewer_Rating",
    result['Overview'] AS "Overview",
    result['Meta_score'] AS "Meta_score",
    result['Director'] AS "Director",
    result['Star1'] AS "Star1",
    result['Star2'] AS "Star2",
    result['Star3'] AS "Star3",
    result['Star4'] AS "Star4",
    result['No_of_Votes'] AS "No_of_Votes",
    result['Gross'] AS "Gross"
  FROM media_records
),
numbered AS (
  SELECT *, CAST(row_number() OVER (ORDER BY load_id, pos) AS INTEGER) AS id FROM flat
),
parsed AS (
  SELECT id,
    CAST("rank" AS INTEGER) AS "rank",
    "Series_Title" AS title,
    (CASE WHEN TRY_CAST(trim("Released_Year") AS DOUBLE) = floor(TRY_CAST(trim("Released_Year") AS DOUBLE)) AND TRY_CAST(trim("Released_Year") AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(trim("Released_Year") AS DOUBLE) AS INTEGER) END) AS released_year,
    "Poster_Link" AS poster_link,
    "Certificate" AS certificate,
    CAST(split_part("Runtime", ' ', 1) AS INTEGER) AS runtime_minutes,
    CAST(ROUND(CASE WHEN NOT isnan(TRY_CAST(trim("Viewer_Rating") AS DOUBLE)) THEN TRY_CAST(trim("Viewer_Rating") AS DOUBLE) END, 1) AS DECIMAL(2,1)) AS viewer_rating,
    "Overview" AS overview,
    (CASE WHEN TRY_CAST(trim("Meta_score") AS DOUBLE) = floor(TRY_CAST(trim("Meta_score") AS DOUBLE)) AND TRY_CAST(trim("Meta_score") AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(trim("Meta_score") AS DOUBLE) AS INTEGER) END) AS meta_score,
    "Director" AS director,
    (CASE WHEN TRY_CAST(trim("No_of_Votes") AS DOUBLE) = floor(TRY_CAST(trim("No_of_Votes") AS DOUBLE)) AND TRY_CAST(trim("No_of_Votes") AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(trim("No_of_Votes") AS DOUBLE) AS INTEGER) END) AS no_of_votes,
    CAST(replace("Gross", ',', '') AS INTEGER) AS gross_revenue_usd
  FROM numbered
),
items AS (
  SELECT load_id, pos, CAST(generate_subscripts(l, 1) - 1 AS INTEGER) AS item_index, unnest(l) AS genre
  FROM (SELECT load_id, pos, string_split("Genre", ', ') AS l FROM flat WHERE "Genre" IS NOT NULL)
),
slots AS (
  SELECT load_id, pos, 1 AS slot, "Star1" AS star FROM flat WHERE "Star1" IS NOT NULL
  UNION ALL SELECT load_id, pos, 2 AS slot, "Star2" AS star FROM flat WHERE "Star2" IS NOT NULL
  UNION ALL SELECT load_id, pos, 3 AS slot, "Star3" AS star FROM flat WHERE "Star3" IS NOT NULL
  UNION ALL SELECT load_id, pos, 4 AS slot, "Star4" AS star FROM flat WHERE "Star4" IS NOT NULL
),
dirs AS (
  SELECT CAST(row_number() OVER (ORDER BY load_id, pos) AS INTEGER) AS id, director
  FROM (
    SELECT director, load_id, pos, row_number() OVER (PARTITION BY director ORDER BY load_id, pos) AS rn
    FROM (SELECT load_id, pos, "Director" AS director FROM flat) WHERE director IS NOT NULL
  ) WHERE rn = 1
),
certs AS (
  SELECT CAST(row_number() OVER (ORDER BY load_id, pos) AS INTEGER) AS id, certificate
  FROM (
    SELECT certificate, load_id, pos, row_number() OVER (PARTITION BY certificate ORDER BY load_id, pos) AS rn
    FROM (SELECT load_id, pos, "Certificate" AS certificate FROM flat) WHERE certificate IS NOT NULL
  ) WHERE rn = 1
),
stars AS (
  SELECT CAST(row_number() OVER (ORDER BY slot, load_id, pos) AS INTEGER) AS id, star
  FROM (
    SELECT star, slot, load_id, pos, row_number() OVER (PARTITION BY star ORDER BY slot, load_id, pos) AS rn
    FROM slots WHERE star IS NOT NULL
  ) WHERE rn = 1
),
genres AS (
  SELECT CAST(row_number() OVER (ORDER BY load_id, pos, item_index) AS INTEGER) AS id, genre
  FROM (
    SELECT genre, load_id, pos, item_index, row_number() OVER (PARTITION BY genre ORDER BY load_id, pos, item_index) AS rn
    FROM items WHERE genre IS NOT NULL
  ) WHERE rn = 1
),
fact AS (
  SELECT p.id, p."rank", p.title, p.released_year, p.poster_link, c.id AS certificate_id, p.runtime_minutes,
    p.viewer_rating, p.overview, p.meta_score, d.id AS director_id, p.no_of_votes, p.gross_revenue_usd
  FROM parsed p LEFT JOIN certs c ON p.certificate = c.certificate LEFT JOIN dirs d ON p.director = d.director
),
media_genres AS (
  SELECT DISTINCT n.id AS media_id, g.id AS genre_id
  FROM (SELECT id, unnest(string_split("Genre", ', ')) AS genre FROM numbered WHERE "Genre" IS NOT NULL) n
  JOIN genres g ON n.genre = g.genre
),
media_stars AS (
  SELECT DISTINCT n.id AS media_id, s.id AS star_id FROM (
    SELECT id, "Star1" AS star FROM numbered WHERE "Star1" IS NOT NULL
    UNION ALL SELECT id, "Star2" AS star FROM numbered WHERE "Star2" IS NOT NULL
    UNION ALL SELECT id, "Star3" AS star FROM numbered WHERE "Star3" IS NOT NULL
    UNION ALL SELECT id, "Star4" AS star FROM numbered WHERE "Star4" IS NOT NULL
  ) n JOIN stars s ON n.star = s.star
)
SELECT CAST(f.id AS INTEGER) AS id, f."rank", f.title, f.released_year, f.poster_link, c.certificate, f.runtime_minutes,
  g.genre, f.viewer_rating, f.overview, f.meta_score, d.director, s.star, f.no_of_votes, f.gross_revenue_usd,
  median(f.gross_revenue_usd) OVER () AS median_gross_revenue_usd,
  f.gross_revenue_usd IS NOT NULL AS gross_given
FROM fact f
LEFT JOIN certs c ON f.certificate_id = c.id
LEFT JOIN dirs d ON f.director_id = d.id
LEFT JOIN (SELECT b.media_id, n.genre FROM media_genres b LEFT JOIN genres n ON b.genre_id = n.id) g ON g.media_id = f.id
LEFT JOIN (SELECT b.media_id, n.star FROM media_stars b LEFT JOIN stars n ON b.star_id = n.id) s ON s.media_id = f.id
) AS q) AS row_count
UNION ALL
SELECT 'gold' AS layer, 'directors' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM (
WITH flat AS (
  SELECT load_id, pos,
    result['rank'] AS "rank",
    result['Series_Title'] AS "Series_Title",
    result['Released_Year'] AS "Released_Year",
    result['Poster_Link'] AS "Poster_Link",
    result['Certificate'] AS "Certificate",
    result['Runtime'] AS "Runtime",
    result['Genre'] AS "Genre",
    result['Viewer_Rating'] AS "Viewer_Rating",
    result['Overview'] AS "Overview",
    result['Meta_score'] AS "Meta_score",
    result['Director'] AS "Director",
    result['Star1'] AS "Star1",
    result['Star2'] AS "Star2",
    result['Star3'] AS "Star3",
    result['Star4'] AS "Star4",
    result['No_of_Votes'] AS "No_of_Votes",
    result['Gross'] AS "Gross"
  FROM media_records
),
dirs AS (
  SELECT CAST(row_number() OVER (ORDER BY load_id, pos) AS INTEGER) AS id, director
  FROM (
    SELECT director, load_id, pos, row_number() OVER (PARTITION BY director ORDER BY load_id, pos) AS rn
    FROM (SELECT load_id, pos, "Director" AS director FROM flat) WHERE director IS NOT NULL
  ) WHERE rn = 1
)
SELECT * FROM dirs
) AS q) AS row_count
UNION ALL
SELECT 'gold' AS layer, 'director_metrics' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM (
WITH flat AS (
  SELECT load_id, pos,
    result['rank'] AS "rank",
    result['Series_Title'] AS "Series_Title",
    result['Released_Year'] AS "Released_Year",
    result['Poster_Link'] AS "Poster_Link",
    result['Certificate'] AS "Certificate",
    result['Runtime'] AS "Runtime",
    result['Genre'] AS "Genre",
    result['Viewer_Rating'] AS "Viewer_Rating",
    result['Overview'] AS "Overview",
    result['Meta_score'] AS "Meta_score",
    result['Director'] AS "Director",
    result['Star1'] AS "Star1",
    result['Star2'] AS "Star2",
    result['Star3'] AS "Star3",
    result['Star4'] AS "Star4",
    result['No_of_Votes'] AS "No_of_Votes",
    result['Gross'] AS "Gross"
  FROM media_records
),
numbered AS (
  SELECT *, CAST(row_number() OVER (ORDER BY load_id, pos) AS INTEGER) AS id FROM flat
),
parsed AS (
  SELECT id,
    CAST("rank" AS INTEGER) AS "rank",
    "Series_Title" AS title,
    (CASE WHEN TRY_CAST(trim("Released_Year") AS DOUBLE) = floor(TRY_CAST(trim("Released_Year") AS DOUBLE)) AND TRY_CAST(trim("Released_Year") AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(trim("Released_Year") AS DOUBLE) AS INTEGER) END) AS released_year,
    "Poster_Link" AS poster_link,
    "Certificate" AS certificate,
    CAST(split_part("Runtime", ' ', 1) AS INTEGER) AS runtime_minutes,
    CAST(ROUND(CASE WHEN NOT isnan(TRY_CAST(trim("Viewer_Rating") AS DOUBLE)) THEN TRY_CAST(trim("Viewer_Rating") AS DOUBLE) END, 1) AS DECIMAL(2,1)) AS viewer_rating,
    "Overview" AS overview,
    (CASE WHEN TRY_CAST(trim("Meta_score") AS DOUBLE) = floor(TRY_CAST(trim("Meta_score") AS DOUBLE)) AND TRY_CAST(trim("Meta_score") AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(trim("Meta_score") AS DOUBLE) AS INTEGER) END) AS meta_score,
    "Director" AS director,
    (CASE WHEN TRY_CAST(trim("No_of_Votes") AS DOUBLE) = floor(TRY_CAST(trim("No_of_Votes") AS DOUBLE)) AND TRY_CAST(trim("No_of_Votes") AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(trim("No_of_Votes") AS DOUBLE) AS INTEGER) END) AS no_of_votes,
    CAST(replace("Gross", ',', '') AS INTEGER) AS gross_revenue_usd
  FROM numbered
),
dirs AS (
  SELECT CAST(row_number() OVER (ORDER BY load_id, pos) AS INTEGER) AS id, director
  FROM (
    SELECT director, load_id, pos, row_number() OVER (PARTITION BY director ORDER BY load_id, pos) AS rn
    FROM (SELECT load_id, pos, "Director" AS director FROM flat) WHERE director IS NOT NULL
  ) WHERE rn = 1
),
certs AS (
  SELECT CAST(row_number() OVER (ORDER BY load_id, pos) AS INTEGER) AS id, certificate
  FROM (
    SELECT certificate, load_id, pos, row_number() OVER (PARTITION BY certificate ORDER BY load_id, pos) AS rn
    FROM (SELECT load_id, pos, "Certificate" AS certificate FROM flat) WHERE certificate IS NOT NULL
  ) WHERE rn = 1
),
fact AS (
  SELECT p.id, p."rank", p.title, p.released_year, p.poster_link, c.id AS certificate_id, p.runtime_minutes,
    p.viewer_rating, p.overview, p.meta_score, d.id AS director_id, p.no_of_votes, p.gross_revenue_usd
  FROM parsed p LEFT JOIN certs c ON p.certificate = c.certificate LEFT JOIN dirs d ON p.director = d.director
)
SELECT CAST(director_id AS INTEGER) AS director_id,
  (CASE WHEN count(gross_revenue_usd) = 0 THEN NULL ELSE CAST(sum(gross_revenue_usd)::HUGEINT // count(gross_revenue_usd) + CASE WHEN 2 * (sum(gross_revenue_usd)::HUGEINT % count(gross_revenue_usd)) > count(gross_revenue_usd) OR (2 * (sum(gross_revenue_usd)::HUGEINT % count(gross_revenue_usd)) = count(gross_revenue_usd) AND (sum(gross_revenue_usd)::HUGEINT // count(gross_revenue_usd)) % 2 = 1) THEN 1 ELSE 0 END AS INTEGER) END) AS mean_gross_revenue_usd,
  (CASE WHEN count(viewer_rating) = 0 THEN NULL ELSE CAST(CAST((2 * sum(CAST(viewer_rating * 10 AS BIGINT))::HUGEINT + count(viewer_rating)) // (2 * count(viewer_rating)) AS DECIMAL(20,0)) / 10 AS DECIMAL(2,1)) END) AS mean_viewer_rating,
  (CASE WHEN count(meta_score) = 0 THEN NULL ELSE CAST(sum(meta_score)::HUGEINT // count(meta_score) + CASE WHEN 2 * (sum(meta_score)::HUGEINT % count(meta_score)) > count(meta_score) OR (2 * (sum(meta_score)::HUGEINT % count(meta_score)) = count(meta_score) AND (sum(meta_score)::HUGEINT // count(meta_score)) % 2 = 1) THEN 1 ELSE 0 END AS INTEGER) END) AS mean_meta_score
FROM fact WHERE director_id IS NOT NULL GROUP BY director_id
) AS q) AS row_count
UNION ALL
SELECT 'gold' AS layer, 'genre_metrics' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM (
WITH flat AS (
  SELECT load_id, pos,
    result['rank'] AS "rank",
    result['Series_Title'] AS "Series_Title",
    result['Released_Year'] AS "Released_Year",
    result['Poster_Link'] AS "Poster_Link",
    result['Certificate'] AS "Certificate",
    result['Runtime'] AS "Runtime",
    result['Genre'] AS "Genre",
    result['Viewer_Rating'] AS "Viewer_Rating",
    result['Overview'] AS "Overview",
    result['Meta_score'] AS "Meta_score",
    result['Director'] AS "Director",
    result['Star1'] AS "Star1",
    result['Star2'] AS "Star2",
    result['Star3'] AS "Star3",
    result['Star4'] AS "Star4",
    result['No_of_Votes'] AS "No_of_Votes",
    result['Gross'] AS "Gross"
  FROM media_records
),
numbered AS (
  SELECT *, CAST(row_number() OVER (ORDER BY load_id, pos) AS INTEGER) AS id FROM flat
),
parsed AS (
  SELECT id,
    CAST("rank" AS INTEGER) AS "rank",
    "Series_Title" AS title,
    (CASE WHEN TRY_CAST(trim("Released_Year") AS DOUBLE) = floor(TRY_CAST(trim("Released_Year") AS DOUBLE)) AND TRY_CAST(trim("Released_Year") AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(trim("Released_Year") AS DOUBLE) AS INTEGER) END) AS released_year,
    "Poster_Link" AS poster_link,
    "Certificate" AS certificate,
    CAST(split_part("Runtime", ' ', 1) AS INTEGER) AS runtime_minutes,
    CAST(ROUND(CASE WHEN NOT isnan(TRY_CAST(trim("Viewer_Rating") AS DOUBLE)) THEN TRY_CAST(trim("Viewer_Rating") AS DOUBLE) END, 1) AS DECIMAL(2,1)) AS viewer_rating,
    "Overview" AS overview,
    (CASE WHEN TRY_CAST(trim("Meta_score") AS DOUBLE) = floor(TRY_CAST(trim("Meta_score") AS DOUBLE)) AND TRY_CAST(trim("Meta_score") AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(trim("Meta_score") AS DOUBLE) AS INTEGER) END) AS meta_score,
    "Director" AS director,
    (CASE WHEN TRY_CAST(trim("No_of_Votes") AS DOUBLE) = floor(TRY_CAST(trim("No_of_Votes") AS DOUBLE)) AND TRY_CAST(trim("No_of_Votes") AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(trim("No_of_Votes") AS DOUBLE) AS INTEGER) END) AS no_of_votes,
    CAST(replace("Gross", ',', '') AS INTEGER) AS gross_revenue_usd
  FROM numbered
),
items AS (
  SELECT load_id, pos, CAST(generate_subscripts(l, 1) - 1 AS INTEGER) AS item_index, unnest(l) AS genre
  FROM (SELECT load_id, pos, string_split("Genre", ', ') AS l FROM flat WHERE "Genre" IS NOT NULL)
),
dirs AS (
  SELECT CAST(row_number() OVER (ORDER BY load_id, pos) AS INTEGER) AS id, director
  FROM (
    SELECT director, load_id, pos, row_number() OVER (PARTITION BY director ORDER BY load_id, pos) AS rn
    FROM (SELECT load_id, pos, "Director" AS director FROM flat) WHERE director IS NOT NULL
  ) WHERE rn = 1
),
certs AS (
  SELECT CAST(row_number() OVER (ORDER BY load_id, pos) AS INTEGER) AS id, certificate
  FROM (
    SELECT certificate, load_id, pos, row_number() OVER (PARTITION BY certificate ORDER BY load_id, pos) AS rn
    FROM (SELECT load_id, pos, "Certificate" AS certificate FROM flat) WHERE certificate IS NOT NULL
  ) WHERE rn = 1
),
genres AS (
  SELECT CAST(row_number() OVER (ORDER BY load_id, pos, item_index) AS INTEGER) AS id, genre
  FROM (
    SELECT genre, load_id, pos, item_index, row_number() OVER (PARTITION BY genre ORDER BY load_id, pos, item_index) AS rn
    FROM items WHERE genre IS NOT NULL
  ) WHERE rn = 1
),
fact AS (
  SELECT p.id, p."rank", p.title, p.released_year, p.poster_link, c.id AS certificate_id, p.runtime_minutes,
    p.viewer_rating, p.overview, p.meta_score, d.id AS director_id, p.no_of_votes, p.gross_revenue_usd
  FROM parsed p LEFT JOIN certs c ON p.certificate = c.certificate LEFT JOIN dirs d ON p.director = d.director
),
media_genres AS (
  SELECT DISTINCT n.id AS media_id, g.id AS genre_id
  FROM (SELECT id, unnest(string_split("Genre", ', ')) AS genre FROM numbered WHERE "Genre" IS NOT NULL) n
  JOIN genres g ON n.genre = g.genre
)
SELECT CAST(b.genre_id AS INTEGER) AS genre_id, min(n.genre) AS genre,
  (CASE WHEN count(f.runtime_minutes) = 0 THEN NULL ELSE CAST(sum(f.runtime_minutes)::HUGEINT // count(f.runtime_minutes) + CASE WHEN 2 * (sum(f.runtime_minutes)::HUGEINT % count(f.runtime_minutes)) > count(f.runtime_minutes) OR (2 * (sum(f.runtime_minutes)::HUGEINT % count(f.runtime_minutes)) = count(f.runtime_minutes) AND (sum(f.runtime_minutes)::HUGEINT // count(f.runtime_minutes)) % 2 = 1) THEN 1 ELSE 0 END AS INTEGER) END) AS mean_runtime_minutes,
  CAST(sum(f.gross_revenue_usd) AS BIGINT) AS total_gross_revenue_usd,
  CAST(CAST(trunc(quantile_cont(CAST(f.viewer_rating * 10 AS BIGINT), 0.5)) AS DECIMAL(20,0)) / 10 AS DECIMAL(2,1)) AS median_viewer_rating,
  CAST(round_even(quantile_cont(f.meta_score, 0.5), 0) AS INTEGER) AS median_meta_score,
  CAST(sum(f.no_of_votes) AS BIGINT) AS total_votes,
  CAST(count(n.genre) AS INTEGER) AS genre_count_in_dataset
FROM media_genres b JOIN fact f ON b.media_id = f.id LEFT JOIN genres n ON b.genre_id = n.id
GROUP BY b.genre_id
) AS q) AS row_count
)
SELECT * FROM counts WHERE NOT EXISTS (SELECT 1 FROM failures)
