-- Null count per record field.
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
SELECT 'rank' AS column_name, CAST(count(*) - count("rank") AS BIGINT) AS null_count FROM flat
UNION ALL SELECT 'Series_Title' AS column_name, CAST(count(*) - count("Series_Title") AS BIGINT) AS null_count FROM flat
UNION ALL SELECT 'Released_Year' AS column_name, CAST(count(*) - count("Released_Year") AS BIGINT) AS null_count FROM flat
UNION ALL SELECT 'Poster_Link' AS column_name, CAST(count(*) - count("Poster_Link") AS BIGINT) AS null_count FROM flat
UNION ALL SELECT 'Certificate' AS column_name, CAST(count(*) - count("Certificate") AS BIGINT) AS null_count FROM flat
UNION ALL SELECT 'Runtime' AS column_name, CAST(count(*) - count("Runtime") AS BIGINT) AS null_count FROM flat
UNION ALL SELECT 'Genre' AS column_name, CAST(count(*) - count("Genre") AS BIGINT) AS null_count FROM flat
UNION ALL SELECT 'Viewer_Rating' AS column_name, CAST(count(*) - count("Viewer_Rating") AS BIGINT) AS null_count FROM flat
UNION ALL SELECT 'Overview' AS column_name, CAST(count(*) - count("Overview") AS BIGINT) AS null_count FROM flat
UNION ALL SELECT 'Meta_score' AS column_name, CAST(count(*) - count("Meta_score") AS BIGINT) AS null_count FROM flat
UNION ALL SELECT 'Director' AS column_name, CAST(count(*) - count("Director") AS BIGINT) AS null_count FROM flat
UNION ALL SELECT 'Star1' AS column_name, CAST(count(*) - count("Star1") AS BIGINT) AS null_count FROM flat
UNION ALL SELECT 'Star2' AS column_name, CAST(count(*) - count("Star2") AS BIGINT) AS null_count FROM flat
UNION ALL SELECT 'Star3' AS column_name, CAST(count(*) - count("Star3") AS BIGINT) AS null_count FROM flat
UNION ALL SELECT 'Star4' AS column_name, CAST(count(*) - count("Star4") AS BIGINT) AS null_count FROM flat
UNION ALL SELECT 'No_of_Votes' AS column_name, CAST(count(*) - count("No_of_Votes") AS BIGINT) AS null_count FROM flat
UNION ALL SELECT 'Gross' AS column_name, CAST(count(*) - count("Gross") AS BIGINT) AS null_count FROM flat
