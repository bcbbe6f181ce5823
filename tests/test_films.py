"""The film catalogue grows load by load and ends the same in any order."""

import os

import pytest
from pyspark.sql import functions as F

from reelhouse import catalogue
from reelhouse.operators.distances import distances
from reelhouse.plans import films
from reelhouse.schemas import RECORD_SCHEMA
from reelhouse.sources.tables import read_table
from tests.compare import rows_of_spark


def _tables(spark, listed):
    """Bronze records and film keys made up for the test, from (load, pos, film, title, votes)."""
    blank = dict.fromkeys(RECORD_SCHEMA.fieldNames())
    records = [(load, pos, {**blank, "rank": "1", "Series_Title": title, "No_of_Votes": votes}) for load, pos, _, title, votes in listed]
    schema = f"load_id long, pos long, result {RECORD_SCHEMA.simpleString()}"
    keys = [(load, pos, film) for load, pos, film, _, _ in listed]
    return spark.createDataFrame(records, schema), spark.createDataFrame(keys, "load_id long, pos long, film_id long")


LISTED = [
    (1, 0, 7, "Old", "10"),
    (1, 1, 8, "Other", None),
    (2, 0, None, "No key", "1"),
    (3, 4, 7, "Late place", "99"),
    (3, 2, 7, "New", "30"),
    (3, 2, 7, "New", "30"),
]


def test_merge_order_does_not_matter(spark):
    records, keys = _tables(spark, LISTED)
    results = []
    for order in ([1, 2, 3], [3, 1, 2], [3, 3, 1]):
        loads = listings = None
        for load in order:
            part = records.where(f"load_id = {load}")
            new = films.film_loads(part, keys)
            loads = films.merge_loads(loads, new)
            listings = films.merge_listings(listings, films.newest_listings(part, new))
        rows = films.catalogue(listings, loads).select("film_id", "first_load_id", "last_load_id", "loads", "title").collect()
        results.append(sorted(map(tuple, rows)))
    assert results == [[(7, 1, 3, 2, "New"), (8, 1, 1, 1, "Other")]] * 3


def test_changes_skip_loads_without_the_film(spark):
    rows = films.snapshot_changes(*_tables(spark, LISTED)).collect()
    assert [tuple(r) for r in rows] == [(7, 3, 1, 30, 10, 20, None, None, None)]


def test_history_is_the_same_in_any_order_of_loads(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    records, keys = read_table(spark, folder, "media_records"), read_table(spark, folder, "record_films")
    listed = films.descriptions(records, films.film_loads(records, keys)).cache()
    loads = [r[0] for r in listed.select("load_id").distinct().collect()]
    late = listed.where(F.col("load_id") == sorted(loads)[len(loads) // 2])
    rest = listed.join(late.select("load_id").distinct(), "load_id", "left_anti")
    whole = rows_of_spark(films.versions(films.merge_descriptions(None, listed)))
    assert rows_of_spark(films.versions(films.merge_descriptions(films.merge_descriptions(None, rest), late))) == whole
    assert rows_of_spark(films.versions(films.merge_descriptions(films.merge_descriptions(None, listed), late))) == whole


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_star_distances_match_a_plain_search(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    titles = {r.id for r in read_table(spark, folder, "title_facts").select("id").collect()}
    casts, roles = {}, {}
    for r in read_table(spark, folder, "title_stars").collect():
        if r.media_id in titles:
            casts.setdefault(r.media_id, set()).add(r.star_id)
            roles.setdefault(r.star_id, set()).add(r.media_id)
    start = min(roles, key=lambda s: (-len(roles[s]), s))
    found, newest = {start: 0}, [start]
    while newest:
        newest = [s for s in {t for n in newest for m in roles[n] for t in casts[m]} if s not in found]
        found |= dict.fromkeys(newest, max(found.values()) + 1)
    got = {r.star_id: r.distance for r in catalogue.star_distances(spark, folder).collect()}
    assert got == {s: found.get(s) for s in roles}


def test_distances_along_a_chain(spark):
    pairs = [(n, m) for n in range(12) for m in (n, n + 1)] + [(99, 50)]
    df = spark.createDataFrame(pairs, "title int, star int")
    assert {tuple(r) for r in distances(df, "title", "star", 0).collect()} == {(n, n) for n in range(13)}
    assert distances(df, "title", "star", 7777).count() == 0
