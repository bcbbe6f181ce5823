-- Audit rows earlier than a lower-id row.
SELECT load_id, loaded_at, previous_max_loaded_at FROM (
  SELECT load_id, loaded_at, max(loaded_at) OVER (ORDER BY load_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_max_loaded_at FROM ingest_log
) WHERE loaded_at < previous_max_loaded_at
