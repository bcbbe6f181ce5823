-- Whole numbers within 32 bits, junk as null.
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
SELECT load_id, pos, (CASE WHEN TRY_CAST(trim("Released_Year") AS DOUBLE) = floor(TRY_CAST(trim("Released_Year") AS DOUBLE)) AND TRY_CAST(trim("Released_Year") AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(trim("Released_Year") AS DOUBLE) AS INTEGER) END) AS released_year, (CASE WHEN TRY_CAST(trim("Meta_score") AS DOUBLE) = floor(TRY_CAST(trim("Meta_score") AS DOUBLE)) AND TRY_CAST(trim("Meta_score") AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(trim("Meta_score") AS DOUBLE) AS INTEGER) END) AS meta_score, (CASE WHEN TRY_CAST(trim("No_of_Votes") AS DOUBLE) = floor(TRY_CAST(trim("No_of_Votes") AS DOUBLE)) AND TRY_CAST(trim("No_of_Votes") AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(trim("No_of_Votes") AS DOUBLE) AS INTEGER) END) AS no_of_votes FROM flat
