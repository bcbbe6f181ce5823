-- Directors placed by rounded mean rating, then mean revenue.
WITH m AS (SELECT CAST(director_id AS BIGINT) AS director_id,
  (CASE WHEN count(gross_revenue_usd) = 0 THEN NULL ELSE CAST(sum(gross_revenue_usd)::HUGEINT // count(gross_revenue_usd) + CASE WHEN 2 * (sum(gross_revenue_usd)::HUGEINT % count(gross_revenue_usd)) > count(gross_revenue_usd) OR (2 * (sum(gross_revenue_usd)::HUGEINT % count(gross_revenue_usd)) = count(gross_revenue_usd) AND (sum(gross_revenue_usd)::HUGEINT // count(gross_revenue_usd)) % 2 = 1) THEN 1 ELSE 0 END AS INTEGER) END) AS mean_gross_revenue_usd,
  (CASE WHEN count(viewer_rating) = 0 THEN NULL ELSE CAST(CAST((2 * sum(CAST(viewer_rating * 10 AS BIGINT))::HUGEINT + count(viewer_rating)) // (2 * count(viewer_rating)) AS DECIMAL(20,0)) / 10 AS DECIMAL(2,1)) END) AS mean_viewer_rating,
  (CASE WHEN count(meta_score) = 0 THEN NULL ELSE CAST(sum(meta_score)::HUGEINT // count(meta_score) + CASE WHEN 2 * (sum(meta_score)::HUGEINT % count(meta_score)) > count(meta_score) OR (2 * (sum(meta_score)::HUGEINT % count(meta_score)) = count(meta_score) AND (sum(meta_score)::HUGEINT // count(meta_score)) % 2 = 1) THEN 1 ELSE 0 END AS INTEGER) END) AS mean_meta_score
FROM title_facts WHERE director_id IS NOT NULL GROUP BY director_id)
SELECT CAST(rank() OVER (ORDER BY m.mean_viewer_rating DESC NULLS LAST, m.mean_gross_revenue_usd DESC NULLS LAST) AS BIGINT) AS place,
  m.director_id, n.director, m.mean_gross_revenue_usd, m.mean_viewer_rating, m.mean_meta_score
FROM m LEFT JOIN director_names n ON m.director_id = n.id
