-- Films that entered, left or stayed between each load and the one before it.
WITH listed AS (
  SELECT m.load_id, f.film_id, CAST(arg_min(m.result['rank'], m.pos) AS INTEGER) AS "rank"
  FROM (SELECT load_id, pos, any_value(result) AS result FROM media_records GROUP BY load_id, pos) m
  JOIN record_films f ON f.load_id = m.load_id AND f.pos = m.pos
  WHERE f.film_id IS NOT NULL GROUP BY m.load_id, f.film_id
),
steps AS (
  SELECT * FROM (SELECT load_id, lag(load_id) OVER (ORDER BY load_id) AS previous_load_id FROM (SELECT DISTINCT load_id FROM media_records))
  WHERE previous_load_id IS NOT NULL
),
films AS (
  SELECT DISTINCT s.load_id, s.previous_load_id, l.film_id FROM steps s JOIN listed l ON l.load_id IN (s.load_id, s.previous_load_id)
)
SELECT f.load_id, f.previous_load_id, f.film_id,
  CASE WHEN b.film_id IS NULL THEN 'entered' WHEN n.film_id IS NULL THEN 'left' ELSE 'stayed' END AS movement,
  n."rank", b."rank" AS previous_rank, CAST(b."rank" AS BIGINT) - n."rank" AS places_gained
FROM films f
LEFT JOIN listed n ON n.load_id = f.load_id AND n.film_id = f.film_id
LEFT JOIN listed b ON b.load_id = f.previous_load_id AND b.film_id = f.film_id
