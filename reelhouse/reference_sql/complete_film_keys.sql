-- The film of each record without a key, from keyed records that agree in title, director and year.
WITH about AS (
  SELECT DISTINCT load_id, pos, lower(trim(result['Series_Title'], ' ')) AS title, lower(trim(result['Director'], ' ')) AS director,
    (CASE WHEN TRY_CAST(trim(result['Released_Year']) AS DOUBLE) = floor(TRY_CAST(trim(result['Released_Year']) AS DOUBLE)) AND TRY_CAST(trim(result['Released_Year']) AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(trim(result['Released_Year']) AS DOUBLE) AS INTEGER) END) AS released_year
  FROM media_records
),
keyed AS (SELECT DISTINCT a.*, f.film_id FROM about a JOIN record_films f ON f.load_id = a.load_id AND f.pos = a.pos WHERE f.film_id IS NOT NULL),
known AS (SELECT title, director, released_year, count(DISTINCT film_id) AS n, min(film_id) AS film_id FROM keyed GROUP BY ALL)
SELECT a.load_id, a.pos, coalesce(k.n, 0) AS candidates, CASE WHEN k.n = 1 THEN k.film_id END AS film_id
FROM about a
LEFT JOIN known k ON k.title = a.title AND k.director = a.director AND k.released_year = a.released_year
WHERE NOT EXISTS (SELECT 1 FROM keyed d WHERE d.load_id = a.load_id AND d.pos = a.pos)
