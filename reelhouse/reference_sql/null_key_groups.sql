-- Titles without a director or a genre row.
SELECT f.id, f.title, f.director_id IS NULL AS no_director, g.media_id IS NULL AS no_genre
FROM title_facts f LEFT JOIN (SELECT DISTINCT media_id FROM title_genres) g ON g.media_id = f.id
WHERE f.director_id IS NULL OR g.media_id IS NULL
