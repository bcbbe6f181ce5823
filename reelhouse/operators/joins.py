"""Equi-joins of a large table against a lookup table.

Spark broadcasts the lookup table if its stored size, or the size of its shuffled
rows, is under ``spark.sql.autoBroadcastJoinThreshold``. Beyond that both sides are
shuffled, and adaptive execution splits what it measured as a hot key's rows
over several tasks, each of which reads the lookup rows of that key. It can only
do so for a side that is shuffled for this very join. A lookup table that was just
grouped or made distinct on the join's key is not, so ``lookup_join`` takes tables
that are stored, or that were computed once by ``materialize``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def lookup_join(
    big: DataFrame, lookup: DataFrame, big_keys: Sequence[str], lookup_keys: Sequence[str], how: str = "left", null_safe: bool = False
) -> DataFrame:
    """Join ``big`` to ``lookup`` on ``big_keys == lookup_keys``, whose names must differ.

    ``how`` keeps ``big`` on the left (inner, left, left_semi or left_anti), the
    side whose hot keys can be split. With ``null_safe``, null keys match each other.
    """
    pairs = [(big[b], lookup[s]) for b, s in zip(big_keys, lookup_keys)]
    return big.join(lookup, [b.eqNullSafe(s) if null_safe else b == s for b, s in pairs], how)
