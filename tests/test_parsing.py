"""Parsers and rounding rules on edge cases."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reelhouse.functions import parsing as P
from reelhouse.functions import rounding as R


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_leading_int(spark):
    assert one_col(spark, ["142 min", "67 min", "95", None], P.parse_leading_int) == [142, 67, 95, None]


@pytest.mark.parametrize("junk", ["", "n/a", "2h 10m", "99999999999 min"])
def test_leading_int_fails_on_junk(spark, junk):
    with pytest.raises(PySparkException):
        one_col(spark, ["142 min", junk], P.parse_leading_int)


def test_grouped_int(spark):
    assert one_col(spark, ["28,341,469", "676,767,676", None], P.parse_grouped_int) == [28341469, 676767676, None]


@pytest.mark.parametrize("junk", ["", "$1,0", "unknown", "2,923,706,026"])
def test_grouped_int_fails_on_junk_or_overflow(spark, junk):
    with pytest.raises(PySparkException):
        one_col(spark, [junk], P.parse_grouped_int)


def test_strict_parsers_fail_without_ansi(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(PySparkException):
            one_col(spark, ["$1,0"], P.parse_grouped_int)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_lenient_int(spark):
    values = ["80.0", " 12 ", "1e3", "PG", "", "NaN", "inf", "80.5", "-3", "2147483648", None, "TV-14", "1994.0"]
    assert one_col(spark, values, P.coerce_int) == [80, 12, 1000, None, None, None, None, None, -3, None, None, None, 1994]


def test_rating(spark):
    assert one_col(spark, ["8.1", "9", " 7.5 ", "N/A", "", "NaN", None], P.coerce_decimal) == [
        Decimal("8.1"), Decimal("9.0"), Decimal("7.5"), None, None, None, None
    ]


def test_rating_that_does_not_fit_fails(spark):
    with pytest.raises(PySparkException):
        one_col(spark, ["10.0"], P.coerce_decimal)


def test_split_keeps_empty_items_and_spaces(spark):
    out = one_col(spark, ["A, B,C, ", "Drama", "", None], P.split_list)
    assert out == [["A", "B,C", ""], ["Drama"], [""], None]


def test_split_separator_is_literal(spark):
    out = one_col(spark, ["a.b|c.d"], lambda c: P.split_list(c, "."))
    assert out == [["a", "b|c", "d"]]


def test_mean_rating_rounds_once_half_up(spark):
    df = spark.createDataFrame([(Decimal("7.7"),)] * 10000 + [(Decimal("7.6"),)] * 10001, "r decimal(2,1)")
    assert df.agg(R.mean_half_up_decimal("r")).first()[0] == Decimal("7.6")
    tie = spark.createDataFrame([(Decimal("8.7"),), (Decimal("8.8"),)], "r decimal(2,1)")
    assert tie.agg(R.mean_half_up_decimal("r")).first()[0] == Decimal("8.8")


def test_integer_mean_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1, 1000), (1, 2003), (2, 2), (2, 3), (3, 3), (3, 4), (4, None)], "g int, v int")
    got = {r[0]: r[1] for r in df.groupBy("g").agg(R.mean_half_even_int("v")).collect()}
    assert got == {1: 1502, 2: 2, 3: 4, 4: None}


def test_integer_mean_half_even_near_the_int_limit(spark):
    big = 2_000_000_001
    df = spark.createDataFrame([(big,)] * 4097 + [(big + 1,)] * 4097, "v int")
    # The mean is 2000000001.5; half to even gives 2000000002.
    assert df.agg(R.mean_half_even_int("v")).first()[0] == big + 1
    odd = spark.createDataFrame([(big + 1,)] * 3 + [(big + 2,)] * 3, "v int")
    assert odd.agg(R.mean_half_even_int("v")).first()[0] == big + 1


def test_median_rating_midpoint_truncates(spark):
    df = spark.createDataFrame([(Decimal("7.6"),), (Decimal("7.7"),)], "r decimal(2,1)")
    assert df.agg(R.median_truncated_decimal("r")).first()[0] == Decimal("7.6")


def test_median_int_half_even(spark):
    df = spark.createDataFrame([(77,), (78,), (81,), (84,)], "v int")
    assert df.agg(R.median_half_even_int("v")).first()[0] == 80
    df2 = spark.createDataFrame([(80,), (85,)], "v int")
    assert df2.agg(R.median_half_even_int("v")).first()[0] == 82
