-- The mart built from bronze records.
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
