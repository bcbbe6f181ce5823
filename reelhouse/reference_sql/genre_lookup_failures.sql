-- Genre items missing from the genre table.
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
items AS (
  SELECT load_id, pos, CAST(generate_subscripts(l, 1) - 1 AS INTEGER) AS item_index, unnest(l) AS genre
  FROM (SELECT load_id, pos, string_split("Genre", ', ') AS l FROM flat WHERE "Genre" IS NOT NULL)
)
SELECT * FROM items i WHERE NOT EXISTS (SELECT 1 FROM genre_names g WHERE g.genre = i.genre)
