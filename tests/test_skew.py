"""Hot keys: one position delivered thousands of times, one title and one
director on most records (all made up for the test)."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelhouse.operators.keys import assign_ranks, unique_id_lookup
from reelhouse.operators.profiling import repeats
from reelhouse.plans import silver
from reelhouse.plans.bronze import flatten_records, number_records
from tests.fixtures import record, records_from

HOT_COPIES = 3000


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    recs = [(1, 5, record(5, Series_Title="Same", Director="Hot Director", Genre="Drama"))] * HOT_COPIES
    for pos in range(200):
        recs.append((2, pos, record(pos, Series_Title="Same" if pos % 2 else f"T{pos}", Director="Hot Director" if pos % 3 else f"D{pos}", Genre="Drama, Crime")))
    path = str(tmp_path_factory.mktemp("skewed") / "records")
    records_from(spark, recs).repartition(8).write.parquet(path)
    return flatten_records(spark.read.parquet(path)), recs


def test_numbering_with_a_hot_copy_group(spark, skewed):
    flat, recs = skewed
    numbered = number_records(flat).select("load_id", "pos", "id").collect()
    assert sorted(r["id"] for r in numbered) == list(range(1, len(recs) + 1))
    hot = sorted(r["id"] for r in numbered if (r["load_id"], r["pos"]) == (1, 5))
    assert hot == list(range(1, HOT_COPIES + 1))
    rest = {(r["load_id"], r["pos"]): r["id"] for r in numbered if r["load_id"] == 2}
    assert [rest[(2, p)] for p in range(200)] == list(range(HOT_COPIES + 1, HOT_COPIES + 201))


def test_copies_of_one_position_are_spread(spark, skewed):
    flat, _ = skewed
    numbered = number_records(flat.where("load_id = 1"))
    # Read back as written: one file per range of copies.
    assert len(numbered.inputFiles()) > 4


def test_repeats_with_a_hot_title(spark, skewed):
    flat, recs = skewed
    got = repeats(flat.select("load_id", "pos", "Series_Title"), "Series_Title", ["load_id", "pos"]).count()
    titles = Counter(r[2]["Series_Title"] for r in recs)
    assert got == len(recs) - len(titles)


def test_director_dimension_with_a_hot_director(spark, skewed):
    flat, _ = skewed
    dim = {r["director"]: r["id"] for r in silver.directors_dimension(flat).collect()}
    assert dim["Hot Director"] == 1
    assert sorted(dim.values()) == list(range(1, len(dim) + 1))


def test_a_hot_lookup_key_is_split(spark, skewed, shuffled_joins):
    flat, recs = skewed
    names = spark.createDataFrame([(i, f"D{i}") for i in range(500)] + [(500, "Hot Director"), (501, "D1")], "id int, director string")
    # A text of its own keeps each row from vanishing in the shuffle's compression.
    rows = flat.select("Director", F.md5(F.monotonically_increasing_id().cast("string")).alias("note"))
    found = unique_id_lookup(rows, names, "Director", "director")
    by_id = Counter(r["lookup_id"] for r in found.collect())
    assert by_id[500] == sum(r[2]["Director"] == "Hot Director" for r in recs) and by_id[None] == 0 and by_id[1] == 0
    ran = found.groupBy("lookup_id").agg(F.max("note"))
    ran.collect()
    assert "skew=true" in ran._jdf.queryExecution().executedPlan().toString()


def test_ties_share_a_place(spark):
    rows = [(i, 7 if i < 900 else None, i % 3 if i >= 900 else 5) for i in range(1000)]
    df = spark.createDataFrame(rows, "id int, a int, b int")
    placed = assign_ranks(df, ["a", "b"], [F.desc_nulls_last("a"), F.desc_nulls_last("b")]).collect()
    counts = Counter((None if r.a is None else r.a, r.b) for r in placed)
    starts = {(7, 5): 1, (None, 2): 901, (None, 1): 901 + counts[None, 2], (None, 0): 901 + counts[None, 2] + counts[None, 1]}
    assert len(placed) == 1000 and all(r.place == starts[r.a, r.b] for r in placed)
