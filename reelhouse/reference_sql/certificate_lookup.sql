-- Certificate id when exactly one name matches.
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
SELECT f.load_id, f.pos, CAST(u.id AS BIGINT) AS certificate_id
FROM flat f LEFT JOIN (SELECT certificate, CASE WHEN count(*) = 1 THEN min(id) END AS id FROM certificate_names WHERE certificate IS NOT NULL GROUP BY certificate) u
ON f."Certificate" = u.certificate
