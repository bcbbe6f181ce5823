-- Each title once per genre text and decade.
WITH named AS (
  SELECT DISTINCT f.id, g.genre, CAST(floor(f.released_year / 10.0) * 10 AS INTEGER) AS decade, f.viewer_rating, f.gross_revenue_usd
  FROM title_facts f
  LEFT JOIN (SELECT b.media_id, n.genre FROM title_genres b LEFT JOIN genre_names n ON b.genre_id = n.id) g ON g.media_id = f.id
)
SELECT genre, decade, count(*) AS titles, avg(CAST(viewer_rating AS DOUBLE)) AS mean_viewer_rating,
  count(gross_revenue_usd) AS titles_with_revenue, CAST(sum(gross_revenue_usd) AS BIGINT) AS total_gross_revenue_usd
FROM named GROUP BY genre, decade
