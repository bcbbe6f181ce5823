"""Reshaping of raw records: flattening, list explosion and slot unpivoting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.parsing import split_list


def flatten(df: DataFrame, struct_col: str = "result", keep: Sequence[str] = ("load_id", "pos")) -> DataFrame:
    """Lift every field of ``struct_col`` to a top-level column, after ``keep``."""
    return df.select(*[F.col(c) for c in keep], f"{struct_col}.*")


def explode_delimited(
    df: DataFrame,
    col: str,
    sep: str = ", ",
    keep: Sequence[str] = ("load_id", "pos"),
    index_col: str = "item_index",
    item_col: str = "item",
) -> DataFrame:
    """One row per item of the ``sep``-separated list in ``col``, with its 0-based place.

    Null lists give no rows; empty items and repeated items are kept.
    """
    return df.select(
        *[F.col(c) for c in keep],
        F.posexplode(split_list(col, sep)).alias(index_col, item_col),
    ).withColumn(index_col, F.col(index_col).cast("int"))


def unpivot_slots(
    df: DataFrame,
    cols: Sequence[str],
    keep: Sequence[str] = ("load_id", "pos"),
    slot_col: str = "slot",
    value_col: str = "value",
) -> DataFrame:
    """One row per non-null value among ``cols``, with its 1-based slot number."""
    slots = F.array(*[F.struct(F.lit(i + 1).alias(slot_col), F.col(c).alias(value_col)) for i, c in enumerate(cols)])
    return (
        df.select(*[F.col(c) for c in keep], F.inline(slots))
        .where(F.col(value_col).isNotNull())
    )


def distinct_items(items: Column) -> Column:
    """Items of an array with repeats and nulls removed, first occurrence kept."""
    return F.array_compact(F.array_distinct(items))


def rows_where(df: DataFrame, col: str, value) -> DataFrame:
    """All rows whose ``col`` equals ``value`` exactly; a null value matches nothing."""
    if value is None:
        return df.where(F.lit(False))
    return df.where(F.col(col) == F.lit(value))
