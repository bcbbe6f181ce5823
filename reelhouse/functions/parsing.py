"""Column parsers for the feed's text fields.

There are two policies. Strict parsers (runtime, revenue, rank) fail the job
on any non-null value they cannot read, because a fact row with a silently
missing runtime or revenue would corrupt every metric built on it. Lenient
parsers (year, score, votes, rating) turn junk into null.

Strict parsers are written with ``try_cast`` plus ``raise_error`` so that
they fail the same way whether or not the session runs in ANSI mode. Spark
prunes unused columns, so a strict check only runs when its column is
computed: write or collect the column to enforce it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around lenient numbers: space, tab, newline, carriage
# return, form feed and vertical tab.
_WHITE_SPACE = " \t\n\r\f\u000b"

# Wide enough for every 32-bit integer and 18 fractional digits, so that a
# fraction far below one unit is still seen.
_EXACT_DECIMAL = "decimal(38,18)"

_INT_MIN = -(2**31)
_INT_MAX = 2**31 - 1


def literal_pattern(sep: str) -> str:
    """A Java regular expression that matches ``sep`` literally."""
    if "\\E" in sep:
        return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    return "\\Q" + sep + "\\E"


def split_list(col: Column | str, sep: str = ", ") -> Column:
    """Split on the exact separator, keeping empty items and all white space.

    ``"A, B,C, "`` gives ``["A", "B,C", ""]``; text without the separator
    gives one item; null stays null.
    """
    return F.split(_col(col), literal_pattern(sep), -1)


def strict_int(text: Column, what: str, type_: str = "int") -> Column:
    """Read text as an integer of the given type, failing the job on anything else."""
    parsed = text.try_cast(type_)
    return F.when(text.isNotNull() & parsed.isNull(), F.raise_error(F.concat(F.lit(f"cannot parse {what}: "), F.coalesce(text, F.lit(""))))).otherwise(parsed)


def leading_int_text(col: Column | str) -> Column:
    """The text before the first space (the whole text if there is none)."""
    return F.substring_index(_col(col), " ", 1)


def parse_leading_int(col: Column | str, what: str = "runtime", type_: str = "int") -> Column:
    """Strict: ``"142 min"`` gives 142; junk such as ``""`` or ``"2h 10m"`` fails."""
    return strict_int(leading_int_text(col), what, type_)


def grouped_int_text(col: Column | str) -> Column:
    """The text with every comma removed."""
    return F.replace(_col(col), F.lit(","), F.lit(""))


def parse_grouped_int(col: Column | str, what: str = "revenue", type_: str = "int") -> Column:
    """Strict: ``"28,341,469"`` gives 28341469; junk or a value beyond the type fails."""
    return strict_int(grouped_int_text(col), what, type_)


def to_int(col: Column | str, what: str = "rank", type_: str = "int") -> Column:
    """Strict integer read of a whole field, such as the feed's rank."""
    return strict_int(_col(col), what, type_)


def exact_number(col: Column | str) -> Column:
    """Lenient read of a decimal number as an exact decimal.

    Surrounding white space is removed; a sign, a fraction and an exponent
    are allowed. Junk, ``NaN`` and infinities give null.
    """
    return F.trim(_col(col), F.lit(_WHITE_SPACE)).try_cast(_EXACT_DECIMAL)


def coerce_int(col: Column | str) -> Column:
    """Lenient integer: the number if it is whole and fits 32 bits, else null.

    ``"80.0"`` gives 80, ``" 12 "`` 12 and ``"1e3"`` 1000; ``"PG"``, ``""``,
    ``"NaN"`` and ``"80.5"`` give null.
    """
    d = exact_number(col)
    ok = (d == F.floor(d)) & (d >= F.lit(_INT_MIN)) & (d <= F.lit(_INT_MAX))
    return F.when(ok, d.cast("int"))


def coerce_long(col: Column | str) -> Column:
    """Lenient whole number of any size within 64 bits, else null."""
    d = exact_number(col)
    ok = (d == F.floor(d)) & (d >= F.lit(-(2**63))) & (d <= F.lit(2**63 - 1))
    return F.when(ok, d.cast("bigint"))


def parse_double(col: Column | str) -> Column:
    """Lenient floating-point read; junk and ``NaN`` give null."""
    d = F.trim(_col(col), F.lit(_WHITE_SPACE)).try_cast("double")
    return F.when(~F.isnan(d), d)


def coerce_decimal(col: Column | str, precision: int = 2, scale: int = 1, what: str = "rating") -> Column:
    """Lenient decimal that must fit ``decimal(precision, scale)``.

    Junk and null give null. A value with at most ``scale`` decimal places is
    kept exactly; more places round half up. A parsed value that does not
    fit fails the job (for ``decimal(2,1)``: 10.0 or more in size).
    """
    d = F.round(exact_number(col), scale)
    fits = F.abs(d) < F.lit(10 ** (precision - scale))
    return F.when(d.isNull(), F.lit(None).cast(f"decimal({precision},{scale})")).when(
        fits, d.cast(f"decimal({precision},{scale})")
    ).otherwise(F.raise_error(F.concat(F.lit(f"{what} does not fit decimal({precision},{scale}): "), d.cast("string"))))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
