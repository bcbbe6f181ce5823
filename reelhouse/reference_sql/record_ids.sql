-- Each record's 1-based place in (load_id, pos) order.
SELECT load_id, pos, CAST(row_number() OVER (ORDER BY load_id, pos) AS INTEGER) AS id FROM media_records
