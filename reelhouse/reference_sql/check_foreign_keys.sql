-- References with no parent row.
SELECT 'title_facts.certificate_id' AS reference, CAST(certificate_id AS BIGINT) AS value, CAST(count(*) AS BIGINT) AS child_rows FROM title_facts x WHERE certificate_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM certificate_names y WHERE y.id = x.certificate_id) GROUP BY certificate_id
UNION ALL SELECT 'title_facts.director_id' AS reference, CAST(director_id AS BIGINT) AS value, CAST(count(*) AS BIGINT) AS child_rows FROM title_facts x WHERE director_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM director_names y WHERE y.id = x.director_id) GROUP BY director_id
UNION ALL SELECT 'title_genres.media_id' AS reference, CAST(media_id AS BIGINT) AS value, CAST(count(*) AS BIGINT) AS child_rows FROM title_genres x WHERE media_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM title_facts y WHERE y.id = x.media_id) GROUP BY media_id
UNION ALL SELECT 'title_stars.media_id' AS reference, CAST(media_id AS BIGINT) AS value, CAST(count(*) AS BIGINT) AS child_rows FROM title_stars x WHERE media_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM title_facts y WHERE y.id = x.media_id) GROUP BY media_id
UNION ALL SELECT 'title_genres.genre_id' AS reference, CAST(genre_id AS BIGINT) AS value, CAST(count(*) AS BIGINT) AS child_rows FROM title_genres x WHERE genre_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM genre_names y WHERE y.id = x.genre_id) GROUP BY genre_id
UNION ALL SELECT 'title_stars.star_id' AS reference, CAST(star_id AS BIGINT) AS value, CAST(count(*) AS BIGINT) AS child_rows FROM title_stars x WHERE star_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM star_names y WHERE y.id = x.star_id) GROUP BY star_id
