"""Benchmark decontamination: which words of which documents repeat a benchmark item.

A document repeats an item where ``WINDOW`` consecutive words of the item, or all
of a shorter one, stand in it. Such a window can only occur where each of its word
shingles does, so one shingle a window is enough to find every place: the one
that is rarest in the documents, and none if a shingle of it never occurs.

The documents are read once for the shingles that any item has, which are few,
and these give both the counts and the places. The chosen shingles are joined to
those places, and a match says how the item would lie in the document. Places
where no whole window fits are left out. For the others, every shingle of the item
has to stand at its own place in the document, and a window is found where enough
of them follow each other. So no text is read twice for this or ever shuffled.
Shingles are told apart by 64-bit hashes; a window of more words than a shingle
rests on several of them. Copies of an item are compared once. Everything is built
from Spark's own functions.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.sources.work import materialize

WINDOW = 10
SHINGLE_WORDS = 5
# Words are runs of digits, letters and everything beyond ASCII; the rest of ASCII parts them.
GAPS = "".join(c for c in map(chr, range(128)) if not c.isalnum())


def words_of(text: str | Column) -> Column:
    """The words of a text, A to Z as small letters; none for null.

    Splitting at one plain character takes a small part of the time of a regular expression.
    """
    spaced = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase + GAPS, string.ascii_lowercase + " " * len(GAPS))
    return F.array_remove(F.split(spaced, " "), "")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used and wherever Spark moves the expression."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _shingles(words: str | Column, size: int) -> Column:
    """The hash of each run of ``size`` words, in order."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.lit(size), *[F.get(words, i + j) for j in range(size)]))


def _rarest(items: DataFrame, counts: DataFrame, window: int) -> DataFrame:
    """Of each window that can occur, the rarest shingle: ``shingle``, ``item``, ``n_item``, ``size`` and ``item_at``, its place in the item."""
    key = ["item", "n_item", "size"]
    placed = items.select(*key, F.posexplode("shingles").alias("item_at", "shingle")).join(counts, "shingle", "left")
    by_place = F.sort_array(F.collect_list(F.struct("item_at", F.coalesce("count", F.lit(0)).alias("count"), "shingle")))
    by_rarity = F.transform(by_place, lambda s: F.struct(s["count"].alias("count"), s["shingle"].alias("shingle"), s["item_at"].alias("item_at")))
    held = _held(window)
    starts = F.sequence(F.lit(1), F.size("ranked") - held + 1)
    chosen = F.array_distinct(F.transform(starts, lambda s: F.array_min(F.slice("ranked", s, held))))
    return (
        placed.groupBy(*key)
        .agg(by_rarity.alias("ranked"))
        .select(*key, F.explode(chosen).alias("rarest"))
        .where("rarest.count > 0")
        .select("rarest.shingle", *key, "rarest.item_at")
    )


def _held(window: int) -> Column:
    """Shingles in one window of an item."""
    return F.least("n_item", F.lit(window)) - F.col("size") + 1


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``hits`` and ``items`` for every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``. ``hits`` are the places, from 0, of the words inside any occurrence of
    a window, in no order; ``items`` are the ids, as sorted texts, of the items with
    such a window.

    A null, empty or wordless text has no words, as a document or as an item.
    Repeated rows, and rows without an id, are judged each by their own text. An item
    without an id makes hits but is not listed. Without documents the result is empty;
    without items nothing is hit. Other columns are not read.
    """
    doc = F.struct("doc_id", F.xxhash64("text").alias("content")).alias("doc")
    copies = (
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), words_of("text").alias("words"))
        .where(F.size("words") > 0)
        .groupBy("words")
        .agg(F.collect_set("item_id").alias("ids"))
        .withColumn("n_item", F.size("words"))
        # Items of fewer words than a shingle are looked up whole.
        .withColumn("size", F.least("n_item", F.lit(size)))
    )
    copies = materialize(copies.withColumn("item", F.monotonically_increasing_id()))
    sizes = [r[0] for r in copies.select("size").distinct().collect()] or [size]
    items = materialize(reduce(DataFrame.unionByName, [copies.where(F.col("size") == k).withColumn("shingles", _shingles("words", k)) for k in sizes]))

    def places(k: int) -> DataFrame:
        read = _once(words_of("text"), lambda w: F.struct(F.size(w).alias("n_words"), _shingles(w, k).alias("shingles")))
        # The outer form, since for the other Spark adds a filter that computes all shingles once more.
        return docs.select(doc, read.alias("read")).select("doc", "read.n_words", F.posexplode_outer("read.shingles").alias("at", "shingle"))

    wanted = materialize(items.select(F.explode("shingles").alias("shingle")).distinct())
    found = materialize(reduce(DataFrame.unionByName, map(places, sizes)).join(wanted, "shingle"))
    rarest = materialize(_rarest(items, found.groupBy("shingle").count(), window))

    length, shift = F.least("n_item", F.lit(window)), F.col("at") - F.col("item_at")
    first = F.greatest(F.lit(0), F.col("item_at") + F.col("size") - length, -shift)
    last = F.least("item_at", F.col("n_item") - length, F.col("n_words") - length - shift)
    laid = found.join(rarest, "shingle").where(first <= last).select("doc", "item", shift.alias("shift")).distinct()
    expected = laid.join(items, "item").select("doc", "item", "shift", "n_item", "size", F.posexplode("shingles").alias("item_at", "shingle"))
    standing = expected.withColumn("at", F.col("item_at") + F.col("shift")).join(found, ["doc", "at", "shingle"], "left_semi")
    # Shingles that follow each other keep the same distance to their number.
    numbered = F.row_number().over(Window.partitionBy("doc", "item", "shift").orderBy("at"))
    runs = (
        standing.withColumn("run", F.col("at") - numbered)
        .groupBy("doc", "item", "shift", "run", "n_item", "size")
        .agg(F.min("at").alias("start"), F.count(F.lit(1)).cast("int").alias("shingles"))
        .where(F.col("shingles") >= _held(window))
        .select("doc", "item", F.sequence("start", F.col("start") + F.col("shingles") + F.col("size") - 2).alias("hits"))
    )
    hit = (
        runs.join(copies.select("item", "ids"), "item")
        .groupBy("doc")
        .agg(F.array_distinct(F.flatten(F.collect_set("hits"))).alias("hits"), F.sort_array(F.array_distinct(F.flatten(F.collect_set("ids")))).alias("items"))
    )
    none = F.array()
    return (
        docs.select(doc, F.size(words_of("text")).alias("n_words"))
        .join(materialize(hit), "doc", "left")
        .select("doc.doc_id", "n_words", F.coalesce("hits", none.cast("array<int>")).alias("hits"), F.coalesce("items", none.cast("array<string>")).alias("items"))
    )
