-- Distinct title-genre pairs.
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
items AS (
  SELECT load_id, pos, CAST(generate_subscripts(l, 1) - 1 AS INTEGER) AS item_index, unnest(l) AS genre
  FROM (SELECT load_id, pos, string_split("Genre", ', ') AS l FROM flat WHERE "Genre" IS NOT NULL)
),
genres AS (
  SELECT CAST(row_number() OVER (ORDER BY load_id, pos, item_index) AS INTEGER) AS id, genre
  FROM (
    SELECT genre, load_id, pos, item_index, row_number() OVER (PARTITION BY genre ORDER BY load_id, pos, item_index) AS rn
    FROM items WHERE genre IS NOT NULL
  ) WHERE rn = 1
),
media_genres AS (
  SELECT DISTINCT n.id AS media_id, g.id AS genre_id
  FROM (SELECT id, unnest(string_split("Genre", ', ')) AS genre FROM numbered WHERE "Genre" IS NOT NULL) n
  JOIN genres g ON n.genre = g.genre
)
SELECT * FROM media_genres
