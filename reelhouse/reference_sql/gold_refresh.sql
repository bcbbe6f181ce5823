-- Rows of each gold table rebuilt from the published model.
SELECT 'media_flat_mart' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM (
SELECT CAST(f.id AS BIGINT) AS id, f."rank", f.title, f.released_year, f.poster_link, c.certificate, f.runtime_minutes,
  g.genre, f.viewer_rating, f.overview, f.meta_score, d.director, s.star, f.no_of_votes, f.gross_revenue_usd,
  median(f.gross_revenue_usd) OVER () AS median_gross_revenue_usd,
  f.gross_revenue_usd IS NOT NULL AS gross_given
FROM title_facts f
LEFT JOIN certificate_names c ON f.certificate_id = c.id
LEFT JOIN director_names d ON f.director_id = d.id
LEFT JOIN (SELECT b.media_id, n.genre FROM title_genres b LEFT JOIN genre_names n ON b.genre_id = n.id) g ON g.media_id = f.id
LEFT JOIN (SELECT b.media_id, n.star FROM title_stars b LEFT JOIN star_names n ON b.star_id = n.id) s ON s.media_id = f.id
) AS q) AS row_count
UNION ALL
SELECT 'directors' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM (
SELECT id, director FROM director_names
) AS q) AS row_count
UNION ALL
SELECT 'director_metrics' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM (
SELECT CAST(director_id AS BIGINT) AS director_id,
  (CASE WHEN count(gross_revenue_usd) = 0 THEN NULL ELSE CAST(sum(gross_revenue_usd)::HUGEINT // count(gross_revenue_usd) + CASE WHEN 2 * (sum(gross_revenue_usd)::HUGEINT % count(gross_revenue_usd)) > count(gross_revenue_usd) OR (2 * (sum(gross_revenue_usd)::HUGEINT % count(gross_revenue_usd)) = count(gross_revenue_usd) AND (sum(gross_revenue_usd)::HUGEINT // count(gross_revenue_usd)) % 2 = 1) THEN 1 ELSE 0 END AS INTEGER) END) AS mean_gross_revenue_usd,
  (CASE WHEN count(viewer_rating) = 0 THEN NULL ELSE CAST(CAST((2 * sum(CAST(viewer_rating * 10 AS BIGINT))::HUGEINT + count(viewer_rating)) // (2 * count(viewer_rating)) AS DECIMAL(20,0)) / 10 AS DECIMAL(2,1)) END) AS mean_viewer_rating,
  (CASE WHEN count(meta_score) = 0 THEN NULL ELSE CAST(sum(meta_score)::HUGEINT // count(meta_score) + CASE WHEN 2 * (sum(meta_score)::HUGEINT % count(meta_score)) > count(meta_score) OR (2 * (sum(meta_score)::HUGEINT % count(meta_score)) = count(meta_score) AND (sum(meta_score)::HUGEINT // count(meta_score)) % 2 = 1) THEN 1 ELSE 0 END AS INTEGER) END) AS mean_meta_score
FROM title_facts WHERE director_id IS NOT NULL GROUP BY director_id
) AS q) AS row_count
UNION ALL
SELECT 'genre_metrics' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM (
SELECT CAST(b.genre_id AS BIGINT) AS genre_id, min(n.genre) AS genre,
  (CASE WHEN count(f.runtime_minutes) = 0 THEN NULL ELSE CAST(sum(f.runtime_minutes)::HUGEINT // count(f.runtime_minutes) + CASE WHEN 2 * (sum(f.runtime_minutes)::HUGEINT % count(f.runtime_minutes)) > count(f.runtime_minutes) OR (2 * (sum(f.runtime_minutes)::HUGEINT % count(f.runtime_minutes)) = count(f.runtime_minutes) AND (sum(f.runtime_minutes)::HUGEINT // count(f.runtime_minutes)) % 2 = 1) THEN 1 ELSE 0 END AS INTEGER) END) AS mean_runtime_minutes,
  CAST(sum(f.gross_revenue_usd) AS BIGINT) AS total_gross_revenue_usd,
  CAST(CAST(trunc(quantile_cont(CAST(f.viewer_rating * 10 AS BIGINT), 0.5)) AS DECIMAL(20,0)) / 10 AS DECIMAL(2,1)) AS median_viewer_rating,
  CAST(round_even(quantile_cont(f.meta_score, 0.5), 0) AS INTEGER) AS median_meta_score,
  CAST(sum(f.no_of_votes) AS BIGINT) AS total_votes,
  CAST(count(n.genre) AS INTEGER) AS genre_count_in_dataset
FROM title_genres b JOIN title_facts f ON b.media_id = f.id LEFT JOIN genre_names n ON b.genre_id = n.id
GROUP BY b.genre_id
) AS q) AS row_count
