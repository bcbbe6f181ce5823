"""Distances from one member to all others that share groups with it, step by step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.sources.work import materialize


def distances(pairs: DataFrame, group: str, member: str, start) -> DataFrame:
    """``member`` and ``distance``, the fewest shared groups that lead from ``start`` to it.

    Members that no chain of groups reaches have no row. Each step joins the newest
    members to their groups and these to their members, so a large group or a member
    of many groups is read row by row and never gathered. It ends when a step
    finds nobody new.
    """
    pairs = materialize(pairs.select(group, member).distinct())
    found = materialize(pairs.where(F.col(member) == F.lit(start)).select(member, F.lit(0).alias("distance")).distinct())
    step = 0
    while found.where(F.col("distance") == step).head(1):
        groups = pairs.join(found.where(F.col("distance") == step), member, "left_semi").select(group)
        reached = pairs.join(groups, group, "left_semi").select(member, F.lit(step + 1).alias("distance"))
        found = materialize(found.unionByName(reached).groupBy(member).agg(F.min("distance").alias("distance")))
        step += 1
    return found
