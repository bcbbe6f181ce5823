-- Per column: type, non-null count and row count.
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
SELECT 'load_id' AS column_name, 'bigint' AS data_type, CAST(count(load_id) AS BIGINT) AS non_null_count, CAST(count(*) AS BIGINT) AS row_count FROM flat
UNION ALL SELECT 'pos', 'bigint', CAST(count(pos) AS BIGINT), CAST(count(*) AS BIGINT) FROM flat
UNION ALL SELECT 'rank', 'string', CAST(count("rank") AS BIGINT), CAST(count(*) AS BIGINT) FROM flat
UNION ALL SELECT 'Series_Title', 'string', CAST(count("Series_Title") AS BIGINT), CAST(count(*) AS BIGINT) FROM flat
UNION ALL SELECT 'Released_Year', 'string', CAST(count("Released_Year") AS BIGINT), CAST(count(*) AS BIGINT) FROM flat
UNION ALL SELECT 'Poster_Link', 'string', CAST(count("Poster_Link") AS BIGINT), CAST(count(*) AS BIGINT) FROM flat
UNION ALL SELECT 'Certificate', 'string', CAST(count("Certificate") AS BIGINT), CAST(count(*) AS BIGINT) FROM flat
UNION ALL SELECT 'Runtime', 'string', CAST(count("Runtime") AS BIGINT), CAST(count(*) AS BIGINT) FROM flat
UNION ALL SELECT 'Genre', 'string', CAST(count("Genre") AS BIGINT), CAST(count(*) AS BIGINT) FROM flat
UNION ALL SELECT 'Viewer_Rating', 'string', CAST(count("Viewer_Rating") AS BIGINT), CAST(count(*) AS BIGINT) FROM flat
UNION ALL SELECT 'Overview', 'string', CAST(count("Overview") AS BIGINT), CAST(count(*) AS BIGINT) FROM flat
UNION ALL SELECT 'Meta_score', 'string', CAST(count("Meta_score") AS BIGINT), CAST(count(*) AS BIGINT) FROM flat
UNION ALL SELECT 'Director', 'string', CAST(count("Director") AS BIGINT), CAST(count(*) AS BIGINT) FROM flat
UNION ALL SELECT 'Star1', 'string', CAST(count("Star1") AS BIGINT), CAST(count(*) AS BIGINT) FROM flat
UNION ALL SELECT 'Star2', 'string', CAST(count("Star2") AS BIGINT), CAST(count(*) AS BIGINT) FROM flat
UNION ALL SELECT 'Star3', 'string', CAST(count("Star3") AS BIGINT), CAST(count(*) AS BIGINT) FROM flat
UNION ALL SELECT 'Star4', 'string', CAST(count("Star4") AS BIGINT), CAST(count(*) AS BIGINT) FROM flat
UNION ALL SELECT 'No_of_Votes', 'string', CAST(count("No_of_Votes") AS BIGINT), CAST(count(*) AS BIGINT) FROM flat
UNION ALL SELECT 'Gross', 'string', CAST(count("Gross") AS BIGINT), CAST(count(*) AS BIGINT) FROM flat
