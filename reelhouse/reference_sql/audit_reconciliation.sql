-- Logged against stored row counts per load.
SELECT coalesce(l.load_id, s.load_id) AS load_id, l.row_count AS logged_rows, CAST(coalesce(s.n, 0) AS BIGINT) AS stored_rows,
  CASE WHEN l.load_id IS NULL THEN 'missing_log' WHEN coalesce(s.n, 0) = 0 THEN 'missing_records'
       WHEN l.row_count = coalesce(s.n, 0) THEN 'match' ELSE 'mismatch' END AS status
FROM ingest_log l FULL OUTER JOIN (SELECT load_id, count(*) AS n FROM media_records GROUP BY load_id) s ON l.load_id = s.load_id
