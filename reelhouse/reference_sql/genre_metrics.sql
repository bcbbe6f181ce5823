-- Per genre: runtime mean, totals, exact medians and count.
SELECT CAST(b.genre_id AS BIGINT) AS genre_id, min(n.genre) AS genre,
  (CASE WHEN count(f.runtime_minutes) = 0 THEN NULL ELSE CAST(sum(f.runtime_minutes)::HUGEINT // count(f.runtime_minutes) + CASE WHEN 2 * (sum(f.runtime_minutes)::HUGEINT % count(f.runtime_minutes)) > count(f.runtime_minutes) OR (2 * (sum(f.runtime_minutes)::HUGEINT % count(f.runtime_minutes)) = count(f.runtime_minutes) AND (sum(f.runtime_minutes)::HUGEINT // count(f.runtime_minutes)) % 2 = 1) THEN 1 ELSE 0 END AS INTEGER) END) AS mean_runtime_minutes,
  CAST(sum(f.gross_revenue_usd) AS BIGINT) AS total_gross_revenue_usd,
  CAST(CAST(trunc(quantile_cont(CAST(f.viewer_rating * 10 AS BIGINT), 0.5)) AS DECIMAL(20,0)) / 10 AS DECIMAL(2,1)) AS median_viewer_rating,
  CAST(round_even(quantile_cont(f.meta_score, 0.5), 0) AS INTEGER) AS median_meta_score,
  CAST(sum(f.no_of_votes) AS BIGINT) AS total_votes,
  CAST(count(n.genre) AS INTEGER) AS genre_count_in_dataset
FROM title_genres b JOIN title_facts f ON b.media_id = f.id LEFT JOIN genre_names n ON b.genre_id = n.id
GROUP BY b.genre_id
