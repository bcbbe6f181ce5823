"""Connected components by alternating large-star and small-star.

Both steps replace edges by edges to the smallest node of a neighbourhood:
large-star links a node's larger neighbours to it, small-star the node itself
and its smaller neighbours. When neither changes the edges, every node is
linked to the smallest node of its component. A node's neighbours are never
gathered: the smallest one is aggregated and joined back, so a node with a
third of all edges is spread over tasks. Each round is written to the shared
folder, so a lost executor repeats a round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.sources.work import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b")))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node that is not a root.

    ``edges`` has two columns of one orderable type. Loops, repeated edges and
    edges with a null end add nothing; without edges the result is empty.
    """
    a, b = edges.columns
    now = materialize(
        edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("a") > F.col("b")))
        .distinct()
    )
    state = None
    while True:
        before, state = state, now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b"))).first()
        if state == before or state[0] == 0:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        now = materialize(_small_star(_large_star(now)).distinct())
