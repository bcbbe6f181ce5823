-- Bridge rows of titles missing from the fact.
SELECT bridge, media_id, member_id, CAST(count(*) AS BIGINT) AS bridge_rows FROM (
  SELECT 'title_genres' AS bridge, media_id, genre_id AS member_id FROM title_genres
  UNION ALL SELECT 'title_stars', media_id, star_id FROM title_stars
) b WHERE NOT EXISTS (SELECT 1 FROM title_facts f WHERE f.id = b.media_id)
GROUP BY bridge, media_id, member_id
