-- Per star: titles and rounded means of revenue, rating and critic score.
SELECT m.star_id, n.star, m.titles, m.mean_gross_revenue_usd, m.mean_viewer_rating, m.mean_meta_score FROM (
  SELECT b.star_id, CAST(count(*) AS BIGINT) AS titles,
    (CASE WHEN count(f.gross_revenue_usd) = 0 THEN NULL ELSE CAST(sum(f.gross_revenue_usd)::HUGEINT // count(f.gross_revenue_usd) + CASE WHEN 2 * (sum(f.gross_revenue_usd)::HUGEINT % count(f.gross_revenue_usd)) > count(f.gross_revenue_usd) OR (2 * (sum(f.gross_revenue_usd)::HUGEINT % count(f.gross_revenue_usd)) = count(f.gross_revenue_usd) AND (sum(f.gross_revenue_usd)::HUGEINT // count(f.gross_revenue_usd)) % 2 = 1) THEN 1 ELSE 0 END AS INTEGER) END) AS mean_gross_revenue_usd,
    (CASE WHEN count(f.viewer_rating) = 0 THEN NULL ELSE CAST(CAST((2 * sum(CAST(f.viewer_rating * 10 AS BIGINT))::HUGEINT + count(f.viewer_rating)) // (2 * count(f.viewer_rating)) AS DECIMAL(20,0)) / 10 AS DECIMAL(2,1)) END) AS mean_viewer_rating,
    (CASE WHEN count(f.meta_score) = 0 THEN NULL ELSE CAST(sum(f.meta_score)::HUGEINT // count(f.meta_score) + CASE WHEN 2 * (sum(f.meta_score)::HUGEINT % count(f.meta_score)) > count(f.meta_score) OR (2 * (sum(f.meta_score)::HUGEINT % count(f.meta_score)) = count(f.meta_score) AND (sum(f.meta_score)::HUGEINT // count(f.meta_score)) % 2 = 1) THEN 1 ELSE 0 END AS INTEGER) END) AS mean_meta_score
  FROM title_stars b JOIN title_facts f ON b.media_id = f.id
  GROUP BY b.star_id
) m LEFT JOIN star_names n ON m.star_id = n.id
