"""Surrogate keys: dense ids in a given order, first-seen order, key lookups.

Dense ids 1..n in a total order are usually written as a ``row_number`` over
an unpartitioned window, which moves every row into one task. Here the rows
are range-partitioned on the order instead. Each partition is numbered
locally in sorted order, and the partition's offset is the running total of
the row counts of all earlier partitions. The offsets table has one row per
partition, so its size is bounded by the partition count, not the data.

The range-partitioned rows are used twice (for the counts and for the ids),
and range bounds come from sampling, which can differ between two
evaluations of an input whose row order is not fixed. They are therefore
written once to the shared folder and read back (``materialize``), so both
uses, and any recomputation after a lost executor, see the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.joins import lookup_join
from reelhouse.operators.ordered import running_sum_before
from reelhouse.session import shuffle_partitions
from reelhouse.sources.work import materialize

_PART = "__part"
_LOCAL = "__local"
_OFFSET = "__offset"
_LOCAL_MASK = (1 << 33) - 1


def assign_dense_ids(df: DataFrame, order: Sequence[str | Column], id_col: str = "id", start: int = 1) -> DataFrame:
    """Add ``id_col``: ``start`` for the first row in ``order``, then +1 per row.

    Rows that tie on ``order`` take consecutive ids in an unspecified order and
    share a task, so pass a total order where either would matter. The result is
    a bigint.
    """
    ranged = df.repartitionByRange(shuffle_partitions(df.sparkSession), *order).sortWithinPartitions(*order)
    # monotonically_increasing_id keeps the partition index in its upper bits
    # and the row's place within the partition in its lower 33 bits.
    tagged = materialize(
        ranged.withColumn(_PART, F.spark_partition_id()).withColumn(
            _LOCAL, F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_MASK))
        )
    )
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy(_PART)
        .agg(F.count(F.lit(1)).alias("__rows"))
        .select(_PART, F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias(_OFFSET))
    )
    # One row per partition: a broadcast bounded by the partition count.
    numbered = tagged.join(F.broadcast(offsets), _PART)
    return numbered.withColumn(id_col, (F.col(_OFFSET) + F.col(_LOCAL) + F.lit(start)).cast("bigint")).drop(
        _PART, _LOCAL, _OFFSET
    )


def assign_ranks(df: DataFrame, keys: Sequence[str], order: Sequence[Column], rank_col: str = "place") -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows strictly before the row in ``order``, a sort of ``keys``.

    Rows equal in every key share a rank, as SQL ``rank()``. Only the distinct keys
    are put in order, each with its number of rows; their ranks are then looked up.
    So rows that tie are never gathered, however many they are.
    """
    rows = materialize(df)
    counted = running_sum_before(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows")), order, "__rows", "__before")
    ranks = materialize(counted.select(*[F.col(k).alias(f"__{k}") for k in keys], (F.col("__before") + 1).alias(rank_col)))
    return lookup_join(rows, ranks, keys, [f"__{k}" for k in keys], null_safe=True).drop(*[f"__{k}" for k in keys])


def first_seen(df: DataFrame, value: str, order: Sequence[str], as_: str | None = None) -> DataFrame:
    """Each distinct non-null ``value`` with the smallest ``order`` tuple it occurs at.

    Returns ``(value, __first)`` where ``__first`` is a struct of ``order``.
    The minimum is a partial aggregate, so a value held by a large share of
    the rows is collapsed on the map side before the shuffle.
    """
    name = as_ or value
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(F.col(value).alias(name))
        .agg(F.min(F.struct(*[F.col(c) for c in order])).alias("__first"))
    )


def dimension_by_first_seen(
    df: DataFrame, value: str, order: Sequence[str], name: str, id_col: str = "id"
) -> DataFrame:
    """A dimension ``(id, name)`` of the distinct non-null values of ``value``,
    with dense ids from 1 in order of each value's first occurrence."""
    seen = first_seen(df, value, order, as_=name)
    first_fields = [F.col(f"__first.{c}") for c in order]
    return assign_dense_ids(seen, first_fields, id_col=id_col).select(F.col(id_col).cast("int"), name)


def unique_id_lookup(
    df: DataFrame,
    dim: DataFrame,
    value_col: str,
    dim_value: str,
    dim_id: str = "id",
    out: str = "lookup_id",
) -> DataFrame:
    """Add ``out``: the id of the single ``dim`` row whose value equals ``value_col``.

    Null when the value is null, unmatched, or held by more than one row of
    ``dim``. Never drops or repeats a row of ``df``. Values compare exactly.
    """
    unique = materialize(
        dim.where(F.col(dim_value).isNotNull())
        .groupBy(F.col(dim_value).alias("__value"))
        .agg(F.count(F.lit(1)).alias("__n"), F.min(dim_id).alias("__id"))
        .select("__value", F.when(F.col("__n") == 1, F.col("__id")).alias(out))
    )
    return lookup_join(df, unique, [value_col], ["__value"]).drop("__value")
