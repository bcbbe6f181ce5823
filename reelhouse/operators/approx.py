"""Approximate aggregates with stated error, from Spark's built-in sketches.

* Quantiles: ``percentile_approx`` (Greenwald-Khanna) returns a value that
  occurs in the data, with rank error at most ``1 / accuracy`` of the count.
* Distinct counts: ``approx_count_distinct`` (HyperLogLog++) with a chosen
  relative standard deviation.
* Frequent items: ``approx_top_k`` (a frequent-items sketch).

All are partial aggregates: each task keeps a bounded sketch, and sketches
merge after the shuffle, so a hot group costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rank error 1 / 10,000 of the count: far inside a 1% tolerance.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of distinct counts; 5 sigma stays inside 5%.
DISTINCT_RSD = 0.01


def approx_median(col: Column | str, accuracy: int = QUANTILE_ACCURACY) -> Column:
    """A value of the column whose rank is within ``1/accuracy`` of the middle."""
    c = F.col(col) if isinstance(col, str) else col
    return F.percentile_approx(c, 0.5, accuracy)


def approx_distinct(col: Column | str, rsd: float = DISTINCT_RSD) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.approx_count_distinct(c, rsd)


def top_k_items(col: str, k: int, max_items_tracked: int = 10_000) -> Column:
    """Array of ``struct(item, count)`` for the ``k`` most frequent non-null values."""
    name = col if isinstance(col, str) else None
    if name is None:
        raise TypeError("top_k_items takes a column name")
    return F.expr(f"approx_top_k(`{name}`, {int(k)}, {int(max_items_tracked)})")
