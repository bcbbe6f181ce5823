-- Mart rows per title from the genre-by-star fan-out.
WITH fan AS (
  SELECT f.id, f.gross_revenue_usd,
    CAST(coalesce(g.n, 0) AS BIGINT) AS genre_rows, CAST(coalesce(s.n, 0) AS BIGINT) AS star_rows,
    CAST(greatest(coalesce(g.n, 0), 1) * greatest(coalesce(s.n, 0), 1) AS BIGINT) AS mart_rows
  FROM title_facts f
  LEFT JOIN (SELECT media_id, count(*) AS n FROM title_genres GROUP BY media_id) g ON g.media_id = f.id
  LEFT JOIN (SELECT media_id, count(*) AS n FROM title_stars GROUP BY media_id) s ON s.media_id = f.id
)
SELECT id, genre_rows, star_rows, mart_rows FROM fan
