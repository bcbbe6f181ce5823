"""Mixing sources to target weights with Sainte-Lague apportionment.

A source's target is its weight's share of all words, at most ``repeats``
times its own words; what a source cannot take is shared out again by weight.
The mix is then cut into equal blocks of one word at most, so that no source is
too small for a block, however large the others are. Every block goes to the source
with the highest quotient target / (2 x blocks so far + 1), which gives whole
numbers of blocks that stay proportional from the first output shard to the
last. Each source's documents are put in a seeded order, and its blocks are
read off that order from the start, around again where it has more blocks than
words. The quotas cut that run into output shards: the words of its first
shard's blocks come first, then those of the second, so that each shard alone
holds the sources in the proportions of the whole mix.

Only the table of sources (one row each) and a few blocks of each source are
ever ordered as a whole; the others are won by division. A document's place in its source is the sum of hash
buckets before its own plus a running sum inside the bucket, so a source with
a third of all rows is spread over tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import shuffle_partitions

SHARDS = 64
# Blocks of each shard, at least; a shard of more words has a block for every word.
BLOCKS_PER_SHARD = 1_024
REPEATS = 3


def word_count(text: str | Column) -> Column:
    """Runs of characters other than space and the control characters tab to carriage return; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int], repeats: int = REPEATS) -> DataFrame:
    """Add ``place`` and ``target`` to a table of ``source`` and ``source_size``.

    Sources ordered by code point, null last, take ``weights`` in turn. With
    sources ordered by limit per weight, those that reach their limit come
    first, and the level that the others share is the highest one found.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    weighed = (
        sizes.withColumn("place", F.row_number().over(by_name))
        .withColumn("weight", F.get(F.array(*map(F.lit, weights)), (F.col("place") - 1) % len(weights)))
        .withColumn("limit", repeats * F.col("source_size").cast("double"))
    )
    everything = Window.partitionBy()
    limits_before = F.sum("limit").over(by_limit) - F.col("limit")
    weights_left = F.sum("weight").over(everything) - F.sum("weight").over(by_limit) + F.col("weight")
    level = (F.sum("source_size").over(everything) - limits_before) / weights_left
    return (
        weighed.withColumn("level", level)
        .withColumn("target", F.least("limit", F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "place", "target")
    )


def shard_quotas(targets: DataFrame, shards: int = SHARDS, blocks: int | None = None) -> DataFrame:
    """``place``, ``shard`` and ``quota``: the blocks each source gives to each output shard.

    The blocks up to the end of a shard are those with the highest quotients.
    With n sources, a source surely wins its share of the blocks less n / 2,
    and can win no more than its share of the blocks plus n / 2, each rounded;
    only the quotients between are ordered.
    """
    everything, upto = Window.partitionBy(), Window.partitionBy("end")
    words = F.sum("target").over(everything)
    size = F.greatest(F.lit(BLOCKS_PER_SHARD), F.ceil(words / shards)) if blocks is None else F.lit(blocks)
    share, total, half = F.col("share"), F.col("total"), F.col("sources") / 2
    quotients = (
        targets.where("target > 0")
        .select("place", "target", (F.col("target") / words).alias("share"), F.count(F.lit(1)).over(everything).alias("sources"), size.alias("size"))
        .withColumn("end", F.explode(F.sequence(F.lit(1), F.lit(shards))))
        .withColumn("total", F.col("end") * F.col("size"))
        .withColumn("sure", F.greatest(F.lit(0), F.floor(share * (total - half) + 0.5) - 1).cast("long"))
        .withColumn("open", total - F.sum("sure").over(upto))
        .withColumn("seat", F.explode(F.sequence(F.col("sure") + 1, F.ceil(share * (total + half) + 0.5) + 1)))
        .withColumn("quotient", F.col("target") / (2 * F.col("seat") - 1))
    )
    order = F.row_number().over(upto.orderBy(F.desc("quotient"), "place", "seat"))
    won = quotients.withColumn("won", (order <= F.col("open")).cast("long")).groupBy("place", "end").agg((F.first("sure") + F.sum("won")).alias("seats"))
    quota = F.col("seats") - F.lag("seats", 1, 0).over(Window.partitionBy("place").orderBy("end"))
    return won.select("place", (F.col("end") - 1).alias("shard"), quota.alias("quota")).where("quota > 0")


def _shard_ends(quotas: str, block: Column) -> Column:
    """The word of a source's run at which each output shard ends, from its ``(shard, quota)`` pairs."""

    def end(shard: Column) -> Column:
        upto = F.filter(quotas, lambda q: q["shard"] <= shard)
        return F.round(F.aggregate(upto, F.lit(0).cast("long"), lambda n, q: n + q["quota"]) * block).cast("long")

    return F.transform(F.sequence(F.lit(0), F.lit(SHARDS - 1)), end)


def _cuts_of_bucket(repeats: int) -> Column:
    """For each pass over a source, the shard in which a bucket starts and the shard ends inside it."""

    def cuts(round_: Column) -> Column:
        first = F.col("__before") + round_ * F.col("source_size")
        return F.struct(
            F.size(F.filter("__ends", lambda e: e <= first)).alias("shard"),
            F.filter("__ends", lambda e: (e > first) & (e < first + F.col("bucket_size"))).alias("ends"),
        )

    return F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), cuts)


def _shards_of_copies(start: Column) -> Column:
    """The shard of each copy of a document whose first word stands at ``start`` in its source."""

    def shard(round_: Column) -> Column:
        cuts, at = F.get("__cuts", round_.cast("int")), start + round_ * F.col("source_size")
        return cuts["shard"] + F.size(F.filter(cuts["ends"], lambda e: e <= at))

    copies = F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)
    return F.when(F.col("copies") > 0, F.transform(copies, shard)).otherwise(F.array().cast("array<int>"))


def mix(
    docs: DataFrame,
    size: Column | None = None,
    weights: Sequence[int] = (1, 2, 3),
    repeats: int = REPEATS,
    seed: int = 11,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``taken``, ``copies`` and ``shards`` to every row of ``docs``.

    ``docs`` has ``doc_id`` and ``source``; ``size`` is its word count unless
    given. ``taken`` counts the document's words in the mix, repeats included,
    and never exceeds ``repeats`` times its size. ``copies`` is the same in
    whole documents, the one on the edge of the last block rounded; ``shards``
    names the output shard of each copy. Reruns give the same mix for the same rows. A null source is a source; a null or empty
    text has size 0 and nothing is taken from it; repeated rows count each;
    an empty table gives an empty result. Existing columns of the added names
    are replaced; others pass unchanged.
    """
    added = ["size", "source_size", "target", "taken", "copies", "shards"]
    bits = max(4, math.ceil(math.log2(4 * shuffle_partitions(docs.sparkSession))))
    rows = (
        docs.withColumn("size", word_count("text") if size is None else size.cast("long"))
        .drop(*added[1:])
        .withColumn("__key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
        .withColumn("__order", F.xxhash64(F.lit(seed), "doc_id", "size"))
        .withColumn("__bucket", F.shiftrightunsigned("__order", 64 - bits))
    )
    buckets = rows.groupBy("__key", "source", "__bucket").agg(F.sum("size").alias("bucket_size"))
    sizes = buckets.groupBy("__key", "source").agg(F.sum("bucket_size").alias("source_size"))
    targets = source_targets(sizes.select("source", "source_size"), weights, repeats)
    quotas = shard_quotas(targets).groupBy("place").agg(
        F.sum("quota").alias("blocks"), F.collect_list(F.struct("shard", "quota")).alias("quotas")
    )
    everything = Window.partitionBy()
    block = F.sum("source_size").over(everything) / F.sum("blocks").over(everything)
    budget = F.least(F.round(F.coalesce("blocks", F.lit(0)) * F.col("block")).cast("long"), repeats * F.col("source_size"))
    drawn = (
        targets.join(quotas, "place", "left")
        .withColumn("block", block)
        .withColumn("budget", budget)
        .select(
            F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("__key"),
            "source_size",
            "target",
            _shard_ends("quotas", F.col("block")).alias("__ends"),
            F.when(F.col("source_size") > 0, F.floor(F.col("budget") / F.col("source_size"))).otherwise(0).alias("__passes"),
            F.when(F.col("source_size") > 0, F.col("budget") % F.col("source_size")).otherwise(0).alias("__rest"),
        )
    )
    before = F.sum("bucket_size").over(Window.partitionBy("__key").orderBy("__bucket")) - F.col("bucket_size")
    places = (
        buckets.select("__key", "__bucket", "bucket_size", before.alias("__before"))
        .join(drawn, "__key")
        .withColumn("__cuts", _cuts_of_bucket(repeats))
        .drop("__ends", "bucket_size")
    )

    inside = Window.partitionBy("__key", "__bucket").orderBy("__order", "doc_id", "size")
    running = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    start = F.col("__before") + F.col("__running")
    part = F.greatest(F.lit(0), F.least("size", F.col("__rest") - start))
    return (
        rows.withColumn("__running", running)
        .join(places, ["__key", "__bucket"])
        .withColumn("taken", F.col("__passes") * F.col("size") + part)
        .withColumn("copies", F.when(F.col("size") > 0, F.col("__passes") + (2 * part >= F.col("size")).cast("long")).otherwise(0))
        .withColumn("shards", _shards_of_copies(start))
        .select(*[c for c in docs.columns if c not in added], *added)
    )
