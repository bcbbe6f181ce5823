"""Staged publishing, audit appends and refreshes that stop part-way."""

import os
import threading

import pytest
from pyspark.sql import functions as F

from reelhouse import catalogue
from reelhouse.plans.bronze import flatten_records
from reelhouse.schemas import AUDIT_SCHEMA
from reelhouse.sources.tables import read_table
from reelhouse.sources.warehouse import CheckFailed, Warehouse


def test_failed_check_keeps_previous_run(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    good = wh.stage("silver")
    good.write("t", spark.range(3))
    good.publish({"none": spark.range(0)})
    bad = wh.stage("silver")
    bad.write("t", spark.range(10))
    with pytest.raises(CheckFailed):
        bad.publish({"dupes": spark.range(2)})
    assert wh.read("silver", "t").count() == 3
    assert len(wh.published_runs("silver")) == 1
    assert not os.path.exists(bad.location)


def test_unpublished_stage_is_invisible(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    st = wh.stage("gold")
    st.write("t", spark.range(3))
    assert wh.latest_run("gold") is None


def test_audit_appends_continue_ids_and_never_rewrite(spark, tmp_path, data_root):
    wh = Warehouse(spark, str(tmp_path))
    log = read_table(spark, os.path.join(data_root, "sf0.01"), "ingest_log")
    wh.seed_audit_log(log)
    before = sorted(tuple(r) for r in wh.audit_log().collect())
    top = log.agg(F.max("load_id")).first()[0]
    wh.append_audit("catalogue feed", 5)
    wh.append_audit("catalogue feed", 7)
    after = sorted(tuple(r) for r in wh.audit_log().collect())
    assert after[: len(before)] == before
    assert [r[0] for r in after[len(before):]] == [top + 1, top + 2]
    assert [r[3] for r in after[len(before):]] == [5, 7]


def test_concurrent_appends_get_distinct_ids(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    threads = [threading.Thread(target=wh.append_audit, args=(f"writer {i}", i)) for i in range(3)]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    ids = sorted(r["load_id"] for r in wh.audit_log().collect())
    assert ids == [1, 2, 3]


def test_jobs_keep_one_lasting_place_per_folder(spark, tmp_path, data_root):
    source, folder = os.path.join(data_root, "sf0.001"), str(tmp_path)
    for name in ("payload_landings", "ingest_log", "director_names"):
        read_table(spark, source, name).write.parquet(f"{folder}/{name}.parquet")
    before = read_table(spark, folder, "ingest_log").agg(F.count("*"), F.max("load_id")).first()
    catalogue.ingestion_audit(spark, folder)
    after = catalogue.ingestion_audit(spark, folder).agg(F.count("*"), F.max("load_id")).first()
    assert (after[0], after[1]) == (before[0] + 2, before[1] + 2)

    catalogue.gold_directors(spark, folder)
    spark.createDataFrame([(7, "Made Up")], "id long, director string").write.mode("overwrite").parquet(f"{folder}/director_names.parquet")
    catalogue.gold_directors(spark, folder)
    found = catalogue.job_warehouse(spark, folder, "gold_directors").read("gold", "directors")
    assert [tuple(r) for r in found.collect()] == [(7, "Made Up")]


def test_missing_genre_or_star_stops_a_bridge(spark, data_root):
    from reelhouse.plans import silver
    from reelhouse.plans.bronze import flatten_records, number_records

    numbered = number_records(flatten_records(read_table(spark, os.path.join(data_root, "sf0.001"), "media_records")))
    for bridge, column in ((silver.genre_bridge, "genre"), (silver.star_bridge, "star")):
        with pytest.raises(Exception, match=f"{column} missing from its dimension"):
            bridge(numbered, spark.createDataFrame([(1, "Made Up")], f"id int, {column} string")).collect()


def test_table_reset_lists_declared_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = {(r["table_name"], r["column_name"]): r for r in catalogue.silver_table_reset(spark, folder).collect()}
    assert len(rows) == 25
    assert {r["row_count"] for r in rows.values()} == {0}
    fact = rows["ranked_media", "director_id"]
    assert (fact["position"], fact["data_type"], fact["refers_to"], fact["next_id"]) == (11, "int", "directors.id", 1)
    assert fact["removed_rows"] == read_table(spark, folder, "title_facts").count()
    assert {k for k, r in rows.items() if r["is_unique"]} == {
        ("directors", "director"), ("stars", "star"), ("genres", "genre"), ("certificates", "certificate")
    }
    assert rows["media_stars", "star_id"]["in_primary_key"] and rows["media_stars", "star_id"]["next_id"] is None
    assert catalogue.job_warehouse(spark, folder, "silver_table_reset").read("silver", "stars").count() == 0


def test_refresh_from_landings_with_junk_publishes_nothing(spark, data_root):
    out = catalogue.refresh_from_landings(spark, os.path.join(data_root, "sf0.001"))
    assert out.count() == 0


def test_concurrent_refresh_publishes_complete_runs(spark, data_root):
    out = catalogue.concurrent_refresh(spark, os.path.join(data_root, "sf0.001")).collect()
    assert len(out) == 11
    assert {r["published_runs"] for r in out} == {2}


def test_reset_layer_publishes_empty_typed_tables(spark, tmp_path):
    from reelhouse.schemas import TABLE_SPECS, table_schema

    wh = Warehouse(spark, str(tmp_path))
    wh.create_layers()
    assert sorted(os.listdir(tmp_path)) == ["bronze", "gold", "silver"]
    specs = {name: table_schema("silver", name) for name in TABLE_SPECS["silver"]}
    wh.reset_layer("silver", specs)
    for name, schema in specs.items():
        t = wh.read("silver", name)
        assert t.count() == 0
        assert [(f.name, f.dataType) for f in t.schema] == [(f.name, f.dataType) for f in schema]


def test_clean_up_keeps_the_newest_runs_and_those_in_use(spark, tmp_path):
    wh, other = Warehouse(spark, str(tmp_path / "a")), Warehouse(spark, str(tmp_path / "b"))
    for n in range(10):
        with wh.publishing() as stage:
            stage("silver").write("t", spark.range(n))
            if n < 5:
                stage("gold").write("t", spark.range(n))
    with other.publishing() as stage:
        stage("gold").write("t", spark.range(3))
    running = wh.stage("gold")
    running.write("t", spark.range(77))
    removed = wh.clean_up(keep=2)
    assert len(removed) == 8 + 3
    assert [len(wh.published_runs(layer)) for layer in ("silver", "gold")] == [2, 2]
    # Two runs of silver alone, two of gold, the one being written, and their markers.
    assert len(wh.fs.list_dirs(str(tmp_path / "a" / "gold" / "_runs"))) == 3
    assert len(wh.fs.list_names(str(tmp_path / "a" / "_published"))) == 4
    assert wh.read("silver", "t").count() == 9 and wh.read("gold", "t").count() == 4
    assert wh.clean_up(keep=2) == [] and other.read("gold", "t").count() == 3
    running.publish()
    assert wh.read("gold", "t").count() == 77
    with pytest.raises(ValueError):
        wh.clean_up(keep=0)


def test_clean_up_leaves_runs_of_other_processes(spark, tmp_path):
    from reelhouse.sources import warehouse

    wh = Warehouse(spark, str(tmp_path / "wh"))
    for n in range(4):
        with wh.publishing() as stage:
            stage("gold").write("t", spark.range(n))
    first = wh.published_runs("gold")[0]
    warehouse._MADE.discard((wh.root, "gold", first))
    wh.clean_up(keep=1)
    assert len(wh.published_runs("gold")) == 2 and wh.read("gold", "t", first).count() == 0


def test_rows_added_to_the_given_log_appear_later(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    rows = [(n, "feed", None, n) for n in (1, 2, 7)]
    log = spark.createDataFrame(rows, AUDIT_SCHEMA)
    wh.seed_audit_log(log.where("load_id < 7"))
    wh.append_audit("job", 5)
    wh.seed_audit_log(log)
    wh.seed_audit_log(log)
    wh.append_audit("job", 6)
    found = sorted((r.load_id, r.source, r.row_count) for r in wh.audit_log().collect())
    assert found == [(1, "feed", 1), (2, "feed", 2), (3, "job", 5), (7, "feed", 7), (8, "job", 6)]
