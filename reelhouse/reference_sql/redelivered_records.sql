-- Positions delivered more than once.
SELECT load_id, pos, CAST(count(*) AS BIGINT) AS copies, count(DISTINCT result) = 1 AS identical
FROM media_records GROUP BY load_id, pos HAVING count(*) > 1
