"""Aggregate expressions with the catalogue's rounding rules.

* Integer means and medians round half to even (1501.5 gives 1502, 2.5 gives 2).
* The mean rating is the exact mean rounded once to one decimal, half up.
* The median rating with an even count is the midpoint cut toward zero to one
  decimal (7.6 and 7.7 give 7.6).

Means are computed from exact sums and counts rather than ``avg``: ``avg``
sums in floating point, which loses units once a sum passes 2**53, and
rounds a decimal mean to intermediate places before the final rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SUM_TYPE = "decimal(38,0)"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _exact_div(a: Column, d: Column) -> tuple[Column, Column]:
    """Quotient and remainder of non-negative whole decimals ``a`` and ``d > 0``."""
    r = F.pmod(a, d)
    q = ((a - r) / d).cast(_SUM_TYPE)
    return q, r


def _with_sign(s: Column, magnitude: Column) -> Column:
    return F.when(s < 0, -magnitude).otherwise(magnitude)


def mean_half_even_int(col: Column | str) -> Column:
    """Mean of the non-null values rounded to an integer, halves to even; null if none."""
    x = _c(col)
    s = F.sum(x.cast(_SUM_TYPE))
    n = F.count(x)
    q, r = _exact_div(F.abs(s), n.cast(_SUM_TYPE))
    twice = r * 2
    up = (twice > n) | ((twice == n) & (F.pmod(q, F.lit(2)) == 1))
    rounded = F.when(up, q + 1).otherwise(q)
    return F.when(n > 0, _with_sign(s, rounded).cast("int"))


def mean_half_up_decimal(col: Column | str, precision: int = 2, scale: int = 1) -> Column:
    """Exact mean of a decimal column rounded once to ``scale`` places, halves up."""
    x = _c(col)
    unit = 10**scale
    s = F.sum((x * unit).cast(_SUM_TYPE))
    n = F.count(x)
    # floor((2a + n) / (2n)) is a / n rounded half up, in whole units.
    q, _ = _exact_div(F.abs(s) * 2 + n, (n * 2).cast(_SUM_TYPE))
    return F.when(n > 0, (_with_sign(s, q) / unit).cast(f"decimal({precision},{scale})"))


def median_half_even_int(col: Column | str) -> Column:
    """Exact median (midpoint of the two middle values when even), rounded half to even."""
    return F.bround(F.percentile(_c(col), F.lit(0.5)), 0).cast("int")


def median_truncated_decimal(col: Column | str, precision: int = 2, scale: int = 1) -> Column:
    """Exact median of a decimal column; an even count's midpoint is cut toward zero.

    Works on whole units of the last place so that the midpoint of two
    values is exact before it is cut.
    """
    unit = 10**scale
    units = (_c(col) * unit).cast("bigint")
    mid = F.percentile(units, F.lit(0.5))
    return (mid.cast("bigint").cast("decimal(38,0)") / unit).cast(f"decimal({precision},{scale})")


def round_half_even_int(col: Column | str) -> Column:
    """Round a floating value to an integer, halves to even."""
    return F.bround(_c(col), 0).cast("int")
