-- Distinct title-star pairs.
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
