-- Rows in, moved, without a parent and published, per table of the repaired model.
WITH director_names_to AS (SELECT id, CASE WHEN director IS NULL THEN id ELSE min(id) OVER (PARTITION BY director) END AS kept FROM director_names),
star_names_to AS (SELECT id, CASE WHEN star IS NULL THEN id ELSE min(id) OVER (PARTITION BY star) END AS kept FROM star_names),
genre_names_to AS (SELECT id, CASE WHEN genre IS NULL THEN id ELSE min(id) OVER (PARTITION BY genre) END AS kept FROM genre_names),
certificate_names_to AS (SELECT id, CASE WHEN certificate IS NULL THEN id ELSE min(id) OVER (PARTITION BY certificate) END AS kept FROM certificate_names),
facts AS (
  SELECT coalesce(c.kept <> f.certificate_id, false) OR coalesce(d.kept <> f.director_id, false) AS moved,
    (f.certificate_id IS NOT NULL AND c.id IS NULL) OR (f.director_id IS NOT NULL AND d.id IS NULL) AS orphan
  FROM title_facts f LEFT JOIN certificate_names_to c ON c.id = f.certificate_id LEFT JOIN director_names_to d ON d.id = f.director_id
),
title_genres_rows AS (
  SELECT b.media_id, n.kept, coalesce(n.kept <> b.genre_id, false) AS moved, f.id IS NULL OR n.id IS NULL AS orphan
  FROM title_genres b LEFT JOIN title_facts f ON f.id = b.media_id LEFT JOIN genre_names_to n ON n.id = b.genre_id
),
title_stars_rows AS (
  SELECT b.media_id, n.kept, coalesce(n.kept <> b.star_id, false) AS moved, f.id IS NULL OR n.id IS NULL AS orphan
  FROM title_stars b LEFT JOIN title_facts f ON f.id = b.media_id LEFT JOIN star_names_to n ON n.id = b.star_id
)
SELECT 'title_facts' AS table_name, count(*) AS input_rows, count_if(moved) AS moved_rows, count_if(orphan) AS orphan_rows, count(*) AS published_rows FROM facts
UNION ALL SELECT 'title_genres', count(*), count_if(moved), count_if(orphan), count(DISTINCT (media_id, kept)) FILTER (NOT orphan) FROM title_genres_rows
UNION ALL SELECT 'title_stars', count(*), count_if(moved), count_if(orphan), count(DISTINCT (media_id, kept)) FILTER (NOT orphan) FROM title_stars_rows
UNION ALL SELECT 'director_names', count(*), 0, 0, count_if(id = kept) FROM director_names_to
UNION ALL SELECT 'star_names', count(*), 0, 0, count_if(id = kept) FROM star_names_to
UNION ALL SELECT 'genre_names', count(*), 0, 0, count_if(id = kept) FROM genre_names_to
UNION ALL SELECT 'certificate_names', count(*), 0, 0, count_if(id = kept) FROM certificate_names_to
