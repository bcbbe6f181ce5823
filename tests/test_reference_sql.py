"""Every query with reference SQL returns the same rows as that SQL in DuckDB."""

import os

import pytest

from reelhouse import catalogue
from reelhouse.reference_sql import reference_sql
from tests.compare import diff, duck, rows_of_spark, rows_of_sql

SQL = reference_sql()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    got = rows_of_spark(getattr(catalogue, name)(spark, folder))
    want = rows_of_sql(duck(folder), SQL[name])
    assert got == want, diff(got, want)


def test_every_reference_sql_names_a_query():
    for name in SQL:
        assert callable(getattr(catalogue, name, None)), name
