"""Declared table constraints as distributed queries that return violations.

Parquet tables do not enforce keys, so each constraint is a query. An empty
result means the constraint holds; a publish step refuses to make tables
visible while any check returns rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that have a null part or occur more than once, with ``occurrences``.

    Nulls form their own group, so all rows with a null key give one row.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(any_null | (F.col("occurrences") > 1))
    )


def unique_violations(df: DataFrame, col: str) -> DataFrame:
    """Non-null values of ``col`` held by more than one row, with ``occurrences``."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def foreign_key_violations(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Non-null ``child[col]`` values with no ``parent[key]``, with ``child_rows``.

    The child is grouped first, so the anti-join sees each value once and a
    value carried by many child rows costs one comparison.
    """
    values = (
        child.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("child_rows"))
    )
    parents = parent.select(F.col(key).alias("__key")).where(F.col("__key").isNotNull()).distinct()
    return values.join(parents, values["value"] == parents["__key"], "left_anti")


def _plain(value: Column) -> Column:
    """A decimal as text without the zeros that only fill its scale."""
    return F.regexp_replace(F.regexp_replace(value.cast("string"), r"(\.\d*?)0+$", "$1"), r"\.$", "")


def range_violations(
    df: DataFrame,
    int_cols: Sequence[str] = (),
    decimal_limits: dict[str, float] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Rows with an integer column outside 32 bits or a decimal at or above its limit in size.

    Returns ``keep`` columns plus ``(column_name, value)`` per offending
    cell, the value written as plain decimal text.
    """
    decimal_limits = decimal_limits or {}
    cells = []
    for c in int_cols:
        v = F.col(c).cast("decimal(38,0)")
        cells.append(F.when((v < INT_MIN) | (v > INT_MAX), F.struct(F.lit(c).alias("column_name"), v.cast("string").alias("value"))))
    for c, limit in decimal_limits.items():
        v = F.col(c)
        cells.append(F.when(F.abs(v) >= F.lit(limit), F.struct(F.lit(c).alias("column_name"), _plain(v).alias("value"))))
    if not cells:
        cells.append(F.lit(None).cast("struct<column_name:string,value:string>"))
    return df.select(*keep, F.explode(F.array_compact(F.array(*cells))).alias("__cell")).select(*keep, "__cell.*")
