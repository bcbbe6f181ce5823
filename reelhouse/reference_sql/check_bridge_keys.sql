-- Repeated or half-null bridge pairs.
SELECT 'title_genres' AS table_name, CAST(media_id AS BIGINT) AS media_id, CAST(genre_id AS BIGINT) AS member_id, CAST(count(*) AS BIGINT) AS occurrences FROM title_genres GROUP BY media_id, genre_id HAVING media_id IS NULL OR genre_id IS NULL OR count(*) > 1
UNION ALL SELECT 'title_stars' AS table_name, CAST(media_id AS BIGINT) AS media_id, CAST(star_id AS BIGINT) AS member_id, CAST(count(*) AS BIGINT) AS occurrences FROM title_stars GROUP BY media_id, star_id HAVING media_id IS NULL OR star_id IS NULL OR count(*) > 1
