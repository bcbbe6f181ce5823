"""Profiles of a raw table, each returned as a DataFrame.

Each profile is a single aggregation pass; per-column results are unpivoted
from one wide aggregate row instead of running one job per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.joins import lookup_join
from reelhouse.sources.work import materialize


def value_counts(df: DataFrame, cols: Sequence[str], name_col: str = "column_name", value_col: str = "value", count_col: str = "value_count") -> DataFrame:
    """Frequency of each non-null value of each column in ``cols``, most frequent first.

    Values are compared as text, exactly.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias(name_col), F.col(c).cast("string").alias(value_col)) for c in cols])
    return (
        df.select(F.inline(pairs))
        .where(F.col(value_col).isNotNull())
        .groupBy(name_col, value_col)
        .agg(F.count(F.lit(1)).alias(count_col))
        .orderBy(F.desc(count_col), name_col, value_col)
    )


def column_summary(df: DataFrame) -> DataFrame:
    """Per column: name, Spark type name, non-null count and the row count."""
    types = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count(F.col(f"`{c}`")).alias(f"__nn{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(types[c]).alias("data_type"),
                F.col(f"__nn{i}").alias("non_null_count"),
                F.col("__rows").alias("row_count"),
            )
            for i, c in enumerate(df.columns)
        ]
    )
    return wide.select(F.inline(rows))


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: the number of null values."""
    cols = list(cols or df.columns)
    wide = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"__n{i}") for i, c in enumerate(cols)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("null_count")) for i, c in enumerate(cols)])
    return wide.select(F.inline(rows))


def repeats(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Every row whose ``key`` equals that of an earlier row in ``order``,
    without gathering any key group in one task.

    Each row gets a row id from its place in the input scan (``df`` must scan
    a stored table). The first occurrence of each key is the smallest
    ``(order..., row id)``, found with a partial aggregate, so a key or a
    group of copies held by a large share of the rows is collapsed on the map
    side. Every other row is a repeat; of several identical copies of the
    first row, all but one are repeats. Null keys form one group.
    """
    keyed = df.withColumn("__uid", F.monotonically_increasing_id())
    first = materialize(keyed.groupBy(F.col(key).alias("__k")).agg(F.min(F.struct(*order, "__uid")).alias("__first")))
    joined = lookup_join(keyed, first, [key], ["__k"], null_safe=True)
    is_first = F.struct(*[F.col(c) for c in order], F.col("__uid")) == F.col("__first")
    return joined.where(~is_first).drop("__k", "__first", "__uid")
