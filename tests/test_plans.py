"""Physical plans: JVM-only expressions, pushed-down scans, no single-task windows over big inputs."""

import os

from reelhouse import catalogue
from reelhouse.plans import gold, silver
from reelhouse.plans.bronze import flatten_records
from reelhouse.sources.tables import read_silver_model, read_table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_silver_and_gold_plans(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    m = read_silver_model(spark, folder)
    for df in (
        gold.genre_metrics(m["title_facts"], m["title_genres"], m["genre_names"]),
        gold.director_metrics(m["title_facts"]),
        gold.mart_fanout(m["title_facts"], m["title_genres"], m["title_stars"]),
        catalogue.parse_fields(spark, folder),
        catalogue.payload_field_types(spark, folder),
        catalogue.ingest_payloads(spark, folder),
    ):
        p = plan(df)
        assert "PythonUDF" not in p and "EvalPython" not in p and "ArrowEvalPython" not in p


def test_mart_plan_has_no_single_partition_exchange(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    m = read_silver_model(spark, folder)
    mart = gold.flat_mart(m["title_facts"], m["title_genres"], m["title_stars"], m["genre_names"], m["star_names"], m["director_names"], m["certificate_names"], median=1.0)
    assert "SinglePartition" not in plan(mart)


def test_dimension_plan_keeps_single_partition_steps_per_partition(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    flat = flatten_records(read_table(spark, folder, "media_records"))
    lines = plan(silver.directors_dimension(flat)).splitlines()
    singles = [i for i, line in enumerate(lines) if "SinglePartition" in line]
    assert singles
    # Each single-partition exchange gathers one count per range partition.
    for i in singles:
        assert "__part" in lines[i + 1]


def test_scan_prunes_nested_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    df = catalogue.parse_runtime(spark, folder)
    p = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<load_id:bigint,pos:bigint,result:struct<Runtime:string>>" in p


def test_filter_reaches_the_scan(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    p = plan(catalogue.title_lookup(spark, folder, title="Harbor"))
    assert "PushedFilters: [IsNotNull(result.Series_Title), EqualTo(result.Series_Title,Harbor)]" in p


def test_mart_fanout_joins_share_one_partitioning_of_the_fact(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    m = read_silver_model(spark, folder)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        mart = gold.flat_mart(m["title_facts"], m["title_genres"], m["title_stars"], m["genre_names"], m["star_names"], m["director_names"], m["certificate_names"], median=1.0)
        p = plan(mart)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # The fact is shuffled by title id once; both bridges are shuffled by media id.
    assert p.count("hashpartitioning(id#") == 1
    assert p.count("SortMergeJoin [id#") == 2
