-- Director metrics from bronze records.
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
