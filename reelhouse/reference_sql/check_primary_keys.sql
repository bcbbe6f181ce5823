-- Null or repeated ids.
SELECT 'title_facts' AS table_name, CAST(id AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM title_facts GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL SELECT 'director_names' AS table_name, CAST(id AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM director_names GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL SELECT 'star_names' AS table_name, CAST(id AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM star_names GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL SELECT 'genre_names' AS table_name, CAST(id AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM genre_names GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL SELECT 'certificate_names' AS table_name, CAST(id AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM certificate_names GROUP BY id HAVING id IS NULL OR count(*) > 1
