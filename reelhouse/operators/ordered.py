"""Running aggregates in a global order without a single-task window.

A running aggregate over all rows in key order is usually written as a
window with ``orderBy`` and no ``partitionBy``, which sorts every row in one
task. Here rows are range-partitioned by the key; each partition's aggregate
is computed once, the aggregates of earlier partitions are combined over the
small per-partition table, and each row then only needs a window inside its
own partition.

The partitioned rows are written once to the shared folder and read back
(``materialize``), since range bounds come from sampling: every use, and any
recomputation after a lost executor, must see the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import shuffle_partitions
from reelhouse.sources.work import materialize

_PART = "__part"


def _ranged(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    n = shuffle_partitions(df.sparkSession)
    return materialize(df.repartitionByRange(n, *order).withColumn(_PART, F.spark_partition_id()))


def running_max_before(df: DataFrame, order_col: str, value_col: str, out: str) -> DataFrame:
    """Add ``out``: the largest ``value_col`` among rows with a smaller ``order_col``.

    Null for the first row(s). Rows with an equal ``order_col`` do not count
    as before each other.
    """
    ranged = _ranged(df, [order_col])
    per_part = ranged.groupBy(_PART).agg(F.max(value_col).alias("__pmax"))
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_part.select(_PART, F.max("__pmax").over(earlier).alias("__carry"))
    # Within a partition: one row per key, then the max over strictly
    # smaller keys, so rows sharing a key never count as before each other.
    keyed = ranged.groupBy(_PART, order_col).agg(F.max(value_col).alias("__kmax"))
    strictly = Window.partitionBy(_PART).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    before_key = keyed.select(_PART, order_col, F.max("__kmax").over(strictly).alias("__local"))
    joined = ranged.join(before_key, [_PART, order_col]).join(F.broadcast(carried), _PART)
    return joined.withColumn(out, F.greatest("__local", "__carry")).drop(_PART, "__local", "__carry")


def running_sum_before(df: DataFrame, order: Sequence[str | Column], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows before this one in ``order``, which must be unique per row."""
    ranged = _ranged(df, order)
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy(_PART)
        .agg(F.sum(value).alias("__psum"))
        .select(_PART, F.coalesce(F.sum("__psum").over(earlier), F.lit(0)).alias("__offset"))
    )
    inside = Window.partitionBy(_PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("__local", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    joined = local.join(F.broadcast(offsets), _PART)
    return joined.withColumn(out, (F.col("__offset") + F.col("__local")).cast("bigint")).drop(_PART, "__offset", "__local")
