-- Violations per declared silver constraint.
SELECT 'title_facts' AS table_name, 'primary_key' AS constraint_name, CAST(count(*) AS BIGINT) AS violations FROM (SELECT id FROM title_facts GROUP BY id HAVING id IS NULL OR count(*) > 1)
UNION ALL SELECT 'director_names' AS table_name, 'primary_key' AS constraint_name, CAST(count(*) AS BIGINT) AS violations FROM (SELECT id FROM director_names GROUP BY id HAVING id IS NULL OR count(*) > 1)
UNION ALL SELECT 'star_names' AS table_name, 'primary_key' AS constraint_name, CAST(count(*) AS BIGINT) AS violations FROM (SELECT id FROM star_names GROUP BY id HAVING id IS NULL OR count(*) > 1)
UNION ALL SELECT 'genre_names' AS table_name, 'primary_key' AS constraint_name, CAST(count(*) AS BIGINT) AS violations FROM (SELECT id FROM genre_names GROUP BY id HAVING id IS NULL OR count(*) > 1)
UNION ALL SELECT 'certificate_names' AS table_name, 'primary_key' AS constraint_name, CAST(count(*) AS BIGINT) AS violations FROM (SELECT id FROM certificate_names GROUP BY id HAVING id IS NULL OR count(*) > 1)
UNION ALL SELECT 'title_genres', 'bridge_key', CAST(count(*) AS BIGINT) FROM (SELECT media_id FROM title_genres GROUP BY media_id, genre_id HAVING media_id IS NULL OR genre_id IS NULL OR count(*) > 1)
UNION ALL SELECT 'title_stars', 'bridge_key', CAST(count(*) AS BIGINT) FROM (SELECT media_id FROM title_stars GROUP BY media_id, star_id HAVING media_id IS NULL OR star_id IS NULL OR count(*) > 1)
UNION ALL SELECT 'director_names', 'unique_name', CAST(count(*) AS BIGINT) FROM (SELECT director FROM director_names WHERE director IS NOT NULL GROUP BY director HAVING count(*) > 1)
UNION ALL SELECT 'star_names', 'unique_name', CAST(count(*) AS BIGINT) FROM (SELECT star FROM star_names WHERE star IS NOT NULL GROUP BY star HAVING count(*) > 1)
UNION ALL SELECT 'genre_names', 'unique_name', CAST(count(*) AS BIGINT) FROM (SELECT genre FROM genre_names WHERE genre IS NOT NULL GROUP BY genre HAVING count(*) > 1)
UNION ALL SELECT 'certificate_names', 'unique_name', CAST(count(*) AS BIGINT) FROM (SELECT certificate FROM certificate_names WHERE certificate IS NOT NULL GROUP BY certificate HAVING count(*) > 1)
UNION ALL SELECT 'title_facts', 'foreign_key:certificate_id', CAST(count(*) AS BIGINT) FROM (SELECT certificate_id FROM title_facts x WHERE certificate_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM certificate_names y WHERE y.id = x.certificate_id) GROUP BY certificate_id)
UNION ALL SELECT 'title_facts', 'foreign_key:director_id', CAST(count(*) AS BIGINT) FROM (SELECT director_id FROM title_facts x WHERE director_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM director_names y WHERE y.id = x.director_id) GROUP BY director_id)
UNION ALL SELECT 'title_genres', 'foreign_key:media_id', CAST(count(*) AS BIGINT) FROM (SELECT media_id FROM title_genres x WHERE media_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM title_facts y WHERE y.id = x.media_id) GROUP BY media_id)
UNION ALL SELECT 'title_stars', 'foreign_key:media_id', CAST(count(*) AS BIGINT) FROM (SELECT media_id FROM title_stars x WHERE media_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM title_facts y WHERE y.id = x.media_id) GROUP BY media_id)
UNION ALL SELECT 'title_genres', 'foreign_key:genre_id', CAST(count(*) AS BIGINT) FROM (SELECT genre_id FROM title_genres x WHERE genre_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM genre_names y WHERE y.id = x.genre_id) GROUP BY genre_id)
UNION ALL SELECT 'title_stars', 'foreign_key:star_id', CAST(count(*) AS BIGINT) FROM (SELECT star_id FROM title_stars x WHERE star_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM star_names y WHERE y.id = x.star_id) GROUP BY star_id)
UNION ALL SELECT 'title_facts', 'type_range', CAST(count(*) AS BIGINT) FROM title_facts WHERE coalesce((CAST(rank AS HUGEINT) NOT BETWEEN -2147483648 AND 2147483647) OR (CAST(released_year AS HUGEINT) NOT BETWEEN -2147483648 AND 2147483647) OR (CAST(runtime_minutes AS HUGEINT) NOT BETWEEN -2147483648 AND 2147483647) OR (CAST(meta_score AS HUGEINT) NOT BETWEEN -2147483648 AND 2147483647) OR (CAST(no_of_votes AS HUGEINT) NOT BETWEEN -2147483648 AND 2147483647) OR (CAST(gross_revenue_usd AS HUGEINT) NOT BETWEEN -2147483648 AND 2147483647) OR abs(viewer_rating) >= 10, false)
