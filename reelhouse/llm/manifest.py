"""A manifest of a dataset as a Merkle tree, with a proof for every row.

Every row is a leaf, the digest of its fields. The leaves of each source, in
order of their ids, are hashed three at a time, level by level, until one digest
stands for the source; the sources' digests are hashed the same way into the
root. Whoever holds the root can check one row from its own fields and its
proof, the digests beside its path, without reading the rest.

A node's place written in base three says where it hangs: each digit is a child's
place in one run. The digits become columns, and grouping them away one after
the other nests the children of a run in their parent. Nodes are nested only
within a block of ``3 ** LEVELS`` of them, so no row of the table grows with the
data, and all levels of a block need one shuffle. Blocks are then the nodes of
the next tier. On the way back, transforming and exploding a nested block gives
every node in it the digests beside its path. A block learns the path above it by
its own number, which no more than one block of rows share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import shuffle_partitions
from reelhouse.sources.work import materialize

# Nodes hashed together.
RUN = 3
# Levels nested in one row: 729 nodes.
LEVELS = 6
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of a row's fields, each ``-`` if null, else its length in bytes, ``:`` and its text."""

    def part(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, fields)), 256)


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda n: n["hash"]), "")


def _placed(leaves: DataFrame) -> DataFrame:
    """Add ``place``, from 0 in order of ``key`` within each tree, and ``size``, the tree's number of leaves.

    Leaves are sorted in ranges. A tree that spans several ranges continues the
    count of the ranges before, which are summed from one row per range and tree.
    """
    order = ["tree", "key", "hash"]
    ranged = leaves.repartitionByRange(shuffle_partitions(leaves.sparkSession), *order).sortWithinPartitions(*order)
    ranged = materialize(ranged.withColumn("range", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()))
    of_tree = Window.partitionBy("tree")
    before = of_tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        ranged.groupBy("tree", "range")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("row").alias("first"))
        .select("tree", "range", "first", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"), F.sum("rows").over(of_tree).alias("size"))
    )
    place = F.col("row") - F.col("first") + F.col("before")
    return ranged.join(parts, ["tree", "range"]).withColumn("place", place).drop("range", "row", "first", "before")


def _nested(nodes: DataFrame) -> DataFrame:
    """Each block of nodes as one row with a ``node`` that holds its ``hash`` and its ``nodes``, nested by level.

    ``nodes`` and the result have ``tree``, ``size`` (the tree's nodes on this level), ``place`` and ``node``.
    """
    digits = [f"digit{level}" for level in range(LEVELS)]
    rows = nodes.select(
        "tree",
        "size",
        F.expr(f"place div {RUN**LEVELS}").alias("block"),
        *[F.expr(f"place div {RUN**level} % {RUN}").alias(digit) for level, digit in enumerate(digits)],
        "node",
    ).repartition("tree", "block")
    for level, digit in enumerate(digits):
        run = F.sort_array(F.collect_list(F.struct(digit, "node")))
        rows = rows.groupBy("tree", "size", "block", *digits[level + 1 :]).agg(F.transform(run, lambda n: n["node"]).alias("nodes"))
        # Once a tree has a single node left, that node stands for itself.
        merged = F.when(F.col("size") > RUN**level, F.sha2(_joined(F.col("nodes")), 256)).otherwise(F.col("nodes")[0]["hash"])
        rows = rows.withColumn("node", F.struct(merged.alias("hash"), "nodes")).drop("nodes")
    return rows.select("tree", F.expr(f"(size + {RUN**LEVELS - 1}) div {RUN**LEVELS}").alias("size"), F.col("block").alias("place"), "node")


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of nodes, blocks of those blocks, and so on until each tree is in one block."""
    tiers = [materialize(_nested(nodes))]
    while tiers[-1].where("size > 1").head(1):
        slim = tiers[-1].select("tree", "size", "place", F.struct("node.hash", "place").alias("node"))
        tiers.append(materialize(_nested(slim)))
    return tiers


def _explode(blocks: DataFrame, keep: Sequence[str]) -> DataFrame:
    """The nodes of each block, with the digests beside their path up the block put before its ``steps``."""

    def beside(node: Column, i: Column) -> Column:
        runs = F.col("node.nodes")
        return F.struct(node.alias("node"), _joined(F.slice(runs, F.lit(1), i)).alias("left"), _joined(F.slice(runs, i + 2, F.lit(RUN))).alias("right"))

    for _ in range(LEVELS):
        opened = blocks.select(*keep, "steps", F.col("node.hash").alias("above"), F.explode(F.transform("node.nodes", beside)).alias("at"))
        # A node that stood for itself took no step.
        steps = F.when(F.col("above") == F.col("at.node.hash"), F.col("steps")).otherwise(
            F.concat(F.array(F.struct("at.left", "at.right")), F.col("steps"))
        )
        blocks = opened.select(*keep, steps.alias("steps"), F.col("at.node").alias("node"))
    return blocks


def _paths(tiers: Sequence[DataFrame], tops: DataFrame) -> DataFrame:
    """Every node of the lowest tier with ``steps``, the digests beside its path up to where its tree's row in ``tops`` leads.

    ``tops`` has ``tree``, ``steps`` and further columns, which all nodes of the tree get.
    """
    keep = [c for c in tops.columns if c != "steps"]
    above = tops.withColumn("place", F.lit(0).cast("long"))
    for tier in reversed(tiers):
        nodes = _explode(tier.select("tree", "place", "node").join(above, ["tree", "place"]), keep)
        if tier is not tiers[0]:
            above = nodes.select(*keep, "steps", "node.place")
    return nodes


def manifest(
    docs: DataFrame, changed: Column | None = None, fields: Sequence[str] = FIELDS, key: str = "doc_id", group: str = "source"
) -> DataFrame:
    """A leaf and a proof for every row of ``docs``, and whether its present text still fits the root.

    The tree is built from ``fields`` as they are. ``changed`` is the ``text`` to
    check against it, the row's own unless given. Returns ``key``, ``leaf``,
    ``subroot`` (of the row's ``group``), ``root``, ``steps`` (the digests to the
    ``left`` and ``right`` of each level's path, from the leaf up), ``folded_root``
    (what the changed row and those digests lead to) and ``verified``.

    A null group is a group, placed first; a null key comes first in its group.
    Rows that repeat a key are leaves of their own, ordered by digest. An empty
    table gives an empty result. Other columns are not read.
    """
    own = [F.col(f) for f in fields]
    present = [changed if f == "text" and changed is not None else F.col(f) for f in fields]
    leaves = materialize(
        docs.select(
            F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
            F.col(key).alias("key"),
            digest(own).alias("hash"),
            digest(present).alias("present"),
        )
    )
    rows = _tiers(_placed(leaves).select("tree", "size", "place", F.struct("hash", "key", "present").alias("node")))
    groups = rows[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "node.hash")
    joined = _tiers(_placed(groups).select("tree", "size", "place", F.struct("hash", "key").alias("node")))
    no_steps = F.array().cast("array<struct<left: string, right: string>>")
    top = joined[-1].select("tree", F.col("node.hash").alias("root"), no_steps.alias("steps"))
    subroots = _paths(joined, top).select(F.col("node.key").alias("tree"), F.col("node.hash").alias("subroot"), "root", "steps")
    folded = F.aggregate("steps", F.col("node.present"), lambda h, s: F.sha2(F.concat(s["left"], h, s["right"]), 256))
    return (
        _paths(rows, subroots)
        .select(F.col("node.key").alias(key), F.col("node.hash").alias("leaf"), "subroot", "root", "steps", folded.alias("folded_root"))
        .withColumn("verified", F.col("folded_root") == F.col("root"))
    )


def proof_digest(steps: str | Column) -> Column:
    """One digest of all the digests of a proof, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["left"], s["right"])), ""), 256)
