-- Median revenue counting each title once.
SELECT CAST(median(gross_revenue_usd) AS DOUBLE) AS median_gross_revenue_usd, CAST(count(gross_revenue_usd) AS BIGINT) AS titles_counted FROM title_facts
