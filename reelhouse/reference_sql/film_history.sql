-- Each film's versions: stretches of loads that describe it alike.
WITH listed AS (
  SELECT f.film_id, m.load_id, min(m.pos) AS pos
  FROM media_records m JOIN record_films f ON f.load_id = m.load_id AND f.pos = m.pos
  WHERE f.film_id IS NOT NULL GROUP BY f.film_id, m.load_id
),
told AS (
  SELECT DISTINCT l.film_id, l.load_id, m.result['Series_Title'] AS title, (CASE WHEN TRY_CAST(trim(m.result['Released_Year']) AS DOUBLE) = floor(TRY_CAST(trim(m.result['Released_Year']) AS DOUBLE)) AND TRY_CAST(trim(m.result['Released_Year']) AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(trim(m.result['Released_Year']) AS DOUBLE) AS INTEGER) END) AS released_year,
    m.result['Certificate'] AS certificate,
    CAST(ROUND(CASE WHEN NOT isnan(TRY_CAST(trim(m.result['Viewer_Rating']) AS DOUBLE)) THEN TRY_CAST(trim(m.result['Viewer_Rating']) AS DOUBLE) END, 1) AS DECIMAL(2,1)) AS viewer_rating,
    (CASE WHEN TRY_CAST(trim(m.result['Meta_score']) AS DOUBLE) = floor(TRY_CAST(trim(m.result['Meta_score']) AS DOUBLE)) AND TRY_CAST(trim(m.result['Meta_score']) AS DOUBLE) BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST(trim(m.result['Meta_score']) AS DOUBLE) AS INTEGER) END) AS meta_score, m.result['Director'] AS director
  FROM listed l JOIN media_records m ON m.load_id = l.load_id AND m.pos = l.pos
),
rowed AS (SELECT *, row(title, released_year, certificate, viewer_rating, meta_score, director)::VARCHAR AS d FROM told),
marked AS (SELECT *, CASE WHEN d IS DISTINCT FROM lag(d) OVER (PARTITION BY film_id ORDER BY load_id) THEN 1 ELSE 0 END AS s FROM rowed),
numbered AS (SELECT *, sum(s) OVER (PARTITION BY film_id ORDER BY load_id) AS v FROM marked)
SELECT film_id, first_load_id, lead(first_load_id) OVER (PARTITION BY film_id ORDER BY v) AS next_load_id, listings,
  title, released_year, certificate, viewer_rating, meta_score, director
FROM (
  SELECT film_id, v, min(load_id) AS first_load_id, count(*) AS listings, title, released_year, certificate, viewer_rating, meta_score, director
  FROM numbered GROUP BY ALL
)
