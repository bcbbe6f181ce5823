-- The four dimensions, tagged.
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
),
slots AS (
  SELECT load_id, pos, 1 AS slot, "Star1" AS star FROM flat WHERE "Star1" IS NOT NULL
  UNION ALL SELECT load_id, pos, 2 AS slot, "Star2" AS star FROM flat WHERE "Star2" IS NOT NULL
  UNION ALL SELECT load_id, pos, 3 AS slot, "Star3" AS star FROM flat WHERE "Star3" IS NOT NULL
  UNION ALL SELECT load_id, pos, 4 AS slot, "Star4" AS star FROM flat WHERE "Star4" IS NOT NULL
),
dirs AS (
  SELECT CAST(row_number() OVER (ORDER BY load_id, pos) AS INTEGER) AS id, director
  FROM (
    SELECT director, load_id, pos, row_number() OVER (PARTITION BY director ORDER BY load_id, pos) AS rn
    FROM (SELECT load_id, pos, "Director" AS director FROM flat) WHERE director IS NOT NULL
  ) WHERE rn = 1
),
certs AS (
  SELECT CAST(row_number() OVER (ORDER BY load_id, pos) AS INTEGER) AS id, certificate
  FROM (
    SELECT certificate, load_id, pos, row_number() OVER (PARTITION BY certificate ORDER BY load_id, pos) AS rn
    FROM (SELECT load_id, pos, "Certificate" AS certificate FROM flat) WHERE certificate IS NOT NULL
  ) WHERE rn = 1
),
stars AS (
  SELECT CAST(row_number() OVER (ORDER BY slot, load_id, pos) AS INTEGER) AS id, star
  FROM (
    SELECT star, slot, load_id, pos, row_number() OVER (PARTITION BY star ORDER BY slot, load_id, pos) AS rn
    FROM slots WHERE star IS NOT NULL
  ) WHERE rn = 1
),
genres AS (
  SELECT CAST(row_number() OVER (ORDER BY load_id, pos, item_index) AS INTEGER) AS id, genre
  FROM (
    SELECT genre, load_id, pos, item_index, row_number() OVER (PARTITION BY genre ORDER BY load_id, pos, item_index) AS rn
    FROM items WHERE genre IS NOT NULL
  ) WHERE rn = 1
)
SELECT 'directors' AS dimension, id, director AS value FROM dirs
UNION ALL SELECT 'certificates', id, certificate FROM certs
UNION ALL SELECT 'stars', id, star FROM stars
UNION ALL SELECT 'genres', id, genre FROM genres
