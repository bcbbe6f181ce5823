"""Landed bodies, ratings and days at the edges of their rules, on rows made up for the test."""

from datetime import datetime, timezone

from reelhouse import catalogue
from reelhouse.operators.constraints import range_violations
from reelhouse.plans.bronze import wide_parsed_values
from reelhouse.schemas import RECORD_FIELDS
from reelhouse.streaming.landings import daily_counts
from pyspark.sql import functions as F

LANDING = "landing_id long, source string, received_at timestamp, http_status int, body string"
NOON = datetime(2025, 3, 1, 12, tzinfo=timezone.utc)


def _landings(spark, bodies):
    return spark.createDataFrame([(i, "s", NOON, 200, b) for i, b in enumerate(bodies)], LANDING)


def _records(spark, **fields):
    n = len(next(iter(fields.values())))
    rows = [(1, i, *[fields.get(f, [None] * n)[i] for f in RECORD_FIELDS]) for i in range(n)]
    return spark.createDataFrame(rows, "load_id long, pos long, " + ", ".join(f"`{f}` string" for f in RECORD_FIELDS))


def test_ratings_keep_their_digits_in_range_report(spark):
    wide = wide_parsed_values(_records(spark, Viewer_Rating=["9.96", "10.25", "10", "8.1"]), ("pos",))
    found = range_violations(wide, (), {"viewer_rating": 10}, ("pos",))
    assert sorted((r["pos"], r["value"]) for r in found.collect()) == [(1, "10.25"), (2, "10")]


def test_rating_filter_and_top_directors_ignore_junk_and_nulls(spark, tmp_path):
    flat = _records(spark, Viewer_Rating=["8.1d", "0x1p3", "8.1", None], Director=[None, None, "A", None])
    flat.select("load_id", "pos", F.struct(*RECORD_FIELDS).alias("result")).write.parquet(str(tmp_path / "media_records.parquet"))
    assert [r["rating"] for r in catalogue.filter_rating_range(spark, str(tmp_path)).collect()] == [8.1]
    assert [tuple(r) for r in catalogue.approx_top_directors(spark, str(tmp_path)).collect()] == [("A", 1)]


def test_days_are_utc_in_any_session(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    late = datetime(2025, 3, 1, 20, tzinfo=timezone.utc)
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        rows = spark.createDataFrame([(1, "s", late, 200, '{"result":[]}')], LANDING)
        assert [str(r["day"]) for r in daily_counts(rows).collect()] == ["2025-03-01"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
