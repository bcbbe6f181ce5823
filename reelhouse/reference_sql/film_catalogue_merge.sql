-- The newest listing of each film, and the loads that list it.
WITH listed AS (
  SELECT f.film_id, m.load_id, min(m.pos) AS pos
  FROM media_records m JOIN record_films f ON f.load_id = m.load_id AND f.pos = m.pos
  WHERE f.film_id IS NOT NULL GROUP BY f.film_id, m.load_id
),
newest AS (
  SELECT film_id, min(load_id) AS first_load_id, max(load_id) AS last_load_id, count(*) AS loads, arg_max(pos, load_id) AS pos, max(load_id) AS load_id
  FROM listed GROUP BY film_id
),
flat AS (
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
  FROM media_records SEMI JOIN newest USING (load_id, pos)
),
parsed AS (
  SELECT load_id, pos,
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
  FROM flat
)
SELECT DISTINCT n.film_id, n.first_load_id, n.last_load_id, n.loads, p.* EXCLUDE (load_id, pos)
FROM newest n JOIN parsed p ON p.load_id = n.load_id AND p.pos = n.pos
