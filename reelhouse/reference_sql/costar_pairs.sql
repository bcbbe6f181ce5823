-- Stars that share titles, with the titles' mean rating.
WITH cast_of AS (
  SELECT DISTINCT b.media_id, b.star_id, f.viewer_rating FROM title_stars b JOIN title_facts f ON f.id = b.media_id
)
SELECT a.star_id AS star_id_1, b.star_id AS star_id_2, any_value(n1.star) AS star_1, any_value(n2.star) AS star_2,
  count(*) AS titles_together, avg(CAST(a.viewer_rating AS DOUBLE)) AS mean_viewer_rating
FROM cast_of a JOIN cast_of b ON a.media_id = b.media_id AND a.star_id < b.star_id
LEFT JOIN star_names n1 ON n1.id = a.star_id
LEFT JOIN star_names n2 ON n2.id = b.star_id
GROUP BY a.star_id, b.star_id
