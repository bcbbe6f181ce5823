-- Value frequencies of title, certificate and genre text.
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
)
SELECT column_name, value, CAST(count(*) AS BIGINT) AS value_count FROM (
  SELECT 'Series_Title' AS column_name, "Series_Title" AS value FROM flat
  UNION ALL SELECT 'Certificate', "Certificate" FROM flat
  UNION ALL SELECT 'Genre', "Genre" FROM flat
) WHERE value IS NOT NULL GROUP BY column_name, value
