-- Distinct star names over the four columns.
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
)
SELECT DISTINCT star FROM slots
