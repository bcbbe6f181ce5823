-- Names held by more than one id.
SELECT 'director_names' AS table_name, director AS name, CAST(count(*) AS BIGINT) AS occurrences FROM director_names WHERE director IS NOT NULL GROUP BY director HAVING count(*) > 1
UNION ALL SELECT 'star_names' AS table_name, star AS name, CAST(count(*) AS BIGINT) AS occurrences FROM star_names WHERE star IS NOT NULL GROUP BY star HAVING count(*) > 1
UNION ALL SELECT 'genre_names' AS table_name, genre AS name, CAST(count(*) AS BIGINT) AS occurrences FROM genre_names WHERE genre IS NOT NULL GROUP BY genre HAVING count(*) > 1
UNION ALL SELECT 'certificate_names' AS table_name, certificate AS name, CAST(count(*) AS BIGINT) AS occurrences FROM certificate_names WHERE certificate IS NOT NULL GROUP BY certificate HAVING count(*) > 1
