"""Repair of a silver model whose names repeat and whose references miss their parents.

Rows of a name table with the same name become one row under their smallest
id, and references follow. A fact's reference without a parent becomes null; a
bridge row without one is set aside; equal bridge pairs become one.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.plans.checks import ModelNames

MOVED, ORPHAN = "__moved", "__orphan"


@dataclass
class Repaired:
    """``marked``: input rows with new references and flags; the rest is derived from it."""

    marked: DataFrame
    kept: DataFrame
    set_aside: DataFrame | None = None


def _merged_names(names: DataFrame, column: str) -> DataFrame:
    """Add ``__to``, the id that each row's name is kept under."""
    same = Window.partitionBy(column)
    return names.withColumn("__to", F.when(F.col(column).isNull(), F.col("id")).otherwise(F.min("id").over(same)))


def _follow(rows: DataFrame, column: str, targets: DataFrame) -> DataFrame:
    """Point ``column`` at its parent's kept id, and note rows that moved or have no parent."""
    parents = targets.select(F.col("id").alias("__id"), "__to")
    joined = rows.join(parents, rows[column] == parents["__id"], "left")
    return (
        joined.withColumn(MOVED, F.col(MOVED) | F.coalesce(F.col("__to") != F.col(column), F.lit(False)))
        .withColumn(ORPHAN, F.col(ORPHAN) | (F.col(column).isNotNull() & F.col("__to").isNull()))
        .withColumn(column, F.col("__to"))
        .drop("__id", "__to")
    )


def repair(t: Mapping[str, DataFrame], names: ModelNames, store=lambda df: df) -> dict[str, Repaired]:
    """The repaired tables of model ``t``; ``store`` keeps rows that are read more than once."""
    targets = {n: store(_merged_names(t[n], column)) for n, column in names.name_tables}
    out = {n: Repaired(df, df.where(F.col("id") == F.col("__to")).drop("__to")) for n, df in targets.items()}
    targets[names.fact] = t[names.fact].select("id", F.col("id").alias("__to"))
    for table in (names.fact, names.genre_bridge, names.star_bridge):
        original = t[table]
        rows = original.withColumn(MOVED, F.lit(False)).withColumn(ORPHAN, F.lit(False))
        if table != names.fact:  # keep the pair as it came, for the rows set aside
            rows = rows.withColumn("__given", F.struct(*original.columns))
        for child, column, parent in names.references:
            if child == table:
                rows = _follow(rows, column, targets[parent])
        marked = store(rows)
        if table == names.fact:
            out[table] = Repaired(marked, marked.select(original.columns))
        else:
            kept = marked.where(~F.col(ORPHAN)).select(original.columns).distinct()
            out[table] = Repaired(marked, kept, marked.where(ORPHAN).select("__given.*"))
    return out


def input_counts(table: str, repaired: Repaired) -> DataFrame:
    """``table_name, input_rows, moved_rows, orphan_rows`` of one repaired table."""
    marked = repaired.marked
    flags = [F.count_if(F.col(c)) if c in marked.columns else F.lit(0).cast("bigint") for c in (MOVED, ORPHAN)]
    counts = marked.agg(F.count(F.lit(1)).alias("input_rows"), flags[0].alias("moved_rows"), flags[1].alias("orphan_rows"))
    return counts.select(F.lit(table).alias("table_name"), "*")
