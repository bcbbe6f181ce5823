-- Certificates with ids in order of first appearance.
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
