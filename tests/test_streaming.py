"""Streaming loads survive stops and restarts and end with the batch load's rows."""

import os
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelhouse import catalogue
from reelhouse.schemas import BRONZE_SCHEMA
from reelhouse.sources.tables import read_table
from reelhouse.streaming import genres as G
from reelhouse.streaming import landings as S


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture()
def landing_files(spark, tmp_path, data_root):
    """The landings split into one Parquet file per landing, in shuffled arrival order."""
    landings = read_table(spark, os.path.join(data_root, "sf0.01"), "payload_landings")
    ids = [r[0] for r in landings.select("landing_id").orderBy(F.desc("landing_id")).collect()]
    src = tmp_path / "landed"
    return landings, ids, str(src)


def land(landings, ids, src, upto):
    """Land the first ``upto`` landings, one file each, written aside and moved in whole."""
    staging = src + "-staging"
    os.makedirs(src, exist_ok=True)
    for i, lid in enumerate(ids[:upto]):
        target = os.path.join(src, f"landing-{i:04d}.parquet")
        if os.path.exists(target):
            continue
        tmp = os.path.join(staging, f"landing-{i:04d}")
        landings.where(F.col("landing_id") == lid).coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.replace(os.path.join(tmp, part), target)


def test_daily_counts_restart(spark, tmp_path, landing_files):
    landings, ids, src = landing_files
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    land(landings, ids, src, 4)
    S.run_to_end(S.start_daily_counts(S.read_landing_stream(spark, src, "*.parquet", 1), out, ck))
    land(landings, ids, src, len(ids))
    S.run_to_end(S.start_daily_counts(S.read_landing_stream(spark, src, "*.parquet", 1), out, ck))
    batch = S.daily_counts(landings)
    assert rows(S.read_daily_counts(spark, out)) == rows(batch)
    # Each of the two runs keeps at most its two newest snapshots.
    snapshots = [d for d in os.listdir(os.path.join(out, S.SNAPSHOTS)) if not d.startswith(".")]
    assert 1 <= len(snapshots) <= 4


def test_genre_metrics_end_the_same_in_any_order_of_loads(spark, tmp_path, data_root):
    """Loads arrive in three runs of the stream, newest first or oldest first, and films change genre between them."""
    folder = os.path.join(data_root, "sf0.001")
    records, films = read_table(spark, folder, "media_records"), read_table(spark, folder, "record_films")
    expected = rows(G.metrics_of_listings(G.current_listings(records, films)))
    loads = sorted(r[0] for r in records.select("load_id").distinct().collect())
    third = len(loads) // 3
    parts = [records.where(F.col("load_id").isin(p)) for p in (loads[:third], loads[third : 2 * third], loads[2 * third :])]
    for name, order in (("late", [2, 0, 1]), ("in_order", [0, 1, 2])):
        src, out, ck = (str(tmp_path / name / part) for part in ("landed", "out", "ck"))
        for part in order:
            parts[part].coalesce(1).write.mode("append").parquet(src)
            S.run_to_end(G.start_genre_metrics(G.read_record_stream(spark, src, "*.parquet", 1), films, out, ck))
        assert rows(G.read_genre_metrics(spark, out)) == expected


def test_genres_of_older_listings_leave_the_metrics(spark):
    """Listings made up for the test: film 1 changes genre, film 2 repeats one, film 3 has none."""
    blank = dict.fromkeys(BRONZE_SCHEMA["result"].dataType.fieldNames())
    listed = [(1, 0, 1, "Drama, War", "90 min"), (2, 3, 1, "Comedy", "100 min"), (2, 1, 2, "War, War", "junk"), (3, 1, 2, "Comedy, Comedy", None), (3, 2, 3, None, "1 min")]
    records = spark.createDataFrame([(load, pos, {**blank, "Genre": g, "Runtime": r}) for load, pos, _, g, r in listed], BRONZE_SCHEMA)
    films = spark.createDataFrame([(load, pos, film) for load, pos, film, _, _ in listed], "load_id long, pos long, film_id long")
    found = G.metrics_of_listings(G.current_listings(records, films)).collect()
    assert [(r["genre"], r["mean_runtime_minutes"], r["genre_count_in_dataset"]) for r in found] == [("Comedy", 100, 2)]


def test_streams_read_tables_stored_as_folders_of_files(spark, tmp_path, data_root):
    source, folder = os.path.join(data_root, "sf0.001"), str(tmp_path)
    for name in ("payload_landings", "media_records", "record_films"):
        read_table(spark, source, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for query in (
        catalogue.stream_ingest_payloads,
        catalogue.stream_audit_log,
        catalogue.stream_daily_landing_counts,
        catalogue.live_genre_metrics,
    ):
        expected = rows(query(spark, source))
        assert expected and rows(query(spark, folder)) == expected
