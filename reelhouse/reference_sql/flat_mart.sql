-- The denormalised mart over the published model.
SELECT CAST(f.id AS BIGINT) AS id, f."rank", f.title, f.released_year, f.poster_link, c.certificate, f.runtime_minutes,
  g.genre, f.viewer_rating, f.overview, f.meta_score, d.director, s.star, f.no_of_votes, f.gross_revenue_usd,
  median(f.gross_revenue_usd) OVER () AS median_gross_revenue_usd,
  f.gross_revenue_usd IS NOT NULL AS gross_given
FROM title_facts f
LEFT JOIN certificate_names c ON f.certificate_id = c.id
LEFT JOIN director_names d ON f.director_id = d.id
LEFT JOIN (SELECT b.media_id, n.genre FROM title_genres b LEFT JOIN genre_names n ON b.genre_id = n.id) g ON g.media_id = f.id
LEFT JOIN (SELECT b.media_id, n.star FROM title_stars b LEFT JOIN star_names n ON b.star_id = n.id) s ON s.media_id = f.id
