-- Spellings that are not the most frequent one of their name.
WITH texts AS (
  SELECT unnest([
    {'kind': 'title', 'spelling': result['Series_Title']}, {'kind': 'director', 'spelling': result['Director']},
    {'kind': 'star', 'spelling': result['Star1']}, {'kind': 'star', 'spelling': result['Star2']},
    {'kind': 'star', 'spelling': result['Star3']}, {'kind': 'star', 'spelling': result['Star4']}], recursive := true)
  FROM media_records
),
counted AS (SELECT kind, spelling, count(*) AS occurrences FROM texts WHERE spelling IS NOT NULL GROUP BY ALL),
named AS (
  SELECT *, first_value(spelling) OVER (PARTITION BY kind, lower(trim(spelling, ' ')) ORDER BY occurrences DESC, spelling) AS preferred
  FROM counted
)
SELECT kind, spelling, preferred, occurrences FROM named WHERE spelling <> preferred
