"""Reading the catalogue's input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def stream_path(folder: str, name: str) -> str:
    """Where a stream finds table ``name`` of ``folder``, be it one file or a folder of files.

    A stream takes a single file only through a pattern; this one matches the table alone.
    """
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


def read_silver_model(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The published silver model: fact, two bridges and four name tables."""
    names = (
        "title_facts",
        "title_genres",
        "title_stars",
        "director_names",
        "star_names",
        "genre_names",
        "certificate_names",
    )
    return {n: read_table(spark, folder, n) for n in names}
