-- Per load: records whose rank is not their payload place plus one.
SELECT load_id, CAST(count(*) AS BIGINT) AS records,
  CAST(count(*) FILTER (WHERE TRY_CAST(result['rank'] AS BIGINT) IS NULL OR TRY_CAST(result['rank'] AS BIGINT) <> pos + 1) AS BIGINT) AS rank_mismatches,
  count(*) FILTER (WHERE TRY_CAST(result['rank'] AS BIGINT) IS NULL OR TRY_CAST(result['rank'] AS BIGINT) <> pos + 1) = 0 AS in_rank_order
FROM media_records GROUP BY load_id
