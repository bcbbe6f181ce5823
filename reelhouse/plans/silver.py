"""Silver layer: four dimensions, the typed fact and two bridges, from bronze records.

Dimension ids are dense from 1 in order of first appearance: directors and
certificates by ``(load_id, pos)``; genres by ``(load_id, pos, item_index)``;
stars column first (all ``Star1`` names, then the ``Star2`` names not yet
seen, and so on). Names match exactly, with no trimming or case folding.

Fact ids are each record's place in ``(load_id, pos)`` order, so a record
delivered twice is two facts. Bridges hold distinct pairs per fact; a pair
repeated within one record (``"Action, Action"``, a star in two slots) is
removed with ``array_distinct`` before exploding, so no shuffle is needed
to de-duplicate them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.parsing import split_list
from reelhouse.operators.joins import lookup_join
from reelhouse.operators.keys import dimension_by_first_seen
from reelhouse.operators.reshape import distinct_items, explode_delimited, unpivot_slots
from reelhouse.plans.bronze import parse_fields
from reelhouse.schemas import FACT_TYPES, STAR_FIELDS

ORDER = ["load_id", "pos"]


def directors_dimension(flat: DataFrame) -> DataFrame:
    return dimension_by_first_seen(flat, "Director", ORDER, "director")


def certificates_dimension(flat: DataFrame) -> DataFrame:
    return dimension_by_first_seen(flat, "Certificate", ORDER, "certificate")


def star_slots(flat: DataFrame, keep: tuple[str, ...] = ("load_id", "pos")) -> DataFrame:
    """One row per non-null ``Star1``..``Star4`` value: ``keep``, ``slot`` (1-4), ``star``."""
    return unpivot_slots(flat, STAR_FIELDS, keep=keep, slot_col="slot", value_col="star")


def stars_dimension(flat: DataFrame) -> DataFrame:
    return dimension_by_first_seen(star_slots(flat), "star", ["slot", *ORDER], "star")


def genre_items(flat: DataFrame, keep: tuple[str, ...] = ("load_id", "pos")) -> DataFrame:
    """One row per item of the exact ``", "``-split genre list: ``keep``, ``item_index``, ``genre``."""
    return explode_delimited(flat, "Genre", ", ", keep=keep, index_col="item_index", item_col="genre")


def genres_dimension(flat: DataFrame) -> DataFrame:
    return dimension_by_first_seen(genre_items(flat), "genre", [*ORDER, "item_index"], "genre")


def conform(df: DataFrame, types: tuple[tuple[str, str], ...]) -> DataFrame:
    """Select and cast columns to a table's declared types (ANSI casts fail on overflow)."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in types])


def fact_table(
    numbered: DataFrame, certificates: DataFrame, directors: DataFrame, types: tuple[tuple[str, str], ...] = FACT_TYPES
) -> DataFrame:
    """One typed row per numbered record, with certificate and director ids looked up.

    ``numbered`` holds ``id`` and the 17 raw fields. Lookups never drop a
    row: a null or unmatched name gives a null id. ``types`` are the fact's columns
    and their types; a record that does not fit them fails the job.
    """
    parsed = parse_fields(numbered, keep=("id",), types=types)
    cert = certificates.select(F.col("certificate").alias("__cert"), F.col("id").alias("certificate_id"))
    dirs = directors.select(F.col("director").alias("__dir"), F.col("id").alias("director_id"))
    with_cert = lookup_join(parsed, cert, ["certificate"], ["__cert"]).drop("__cert")
    with_dir = lookup_join(with_cert, dirs, ["director"], ["__dir"]).drop("__dir")
    return conform(with_dir, types)


def _required(id_col: str, what: str):
    return F.when(F.col(id_col).isNull(), F.raise_error(F.lit(f"{what} missing from its dimension"))).otherwise(F.col(id_col))


def genre_bridge(numbered: DataFrame, genres: DataFrame) -> DataFrame:
    """Distinct ``(media_id, genre_id)`` pairs; every item must be in ``genres``."""
    items = numbered.select("id", F.explode(distinct_items(split_list("Genre", ", "))).alias("genre"))
    dim = genres.select(F.col("genre").alias("__g"), F.col("id").alias("genre_id"))
    joined = lookup_join(items, dim, ["genre"], ["__g"])
    return joined.select(F.col("id").cast("int").alias("media_id"), _required("genre_id", "genre").cast("int").alias("genre_id"))


def star_bridge(numbered: DataFrame, stars: DataFrame) -> DataFrame:
    """Distinct ``(media_id, star_id)`` pairs; every star must be in ``stars``."""
    items = numbered.select("id", F.explode(distinct_items(F.array(*[F.col(c) for c in STAR_FIELDS]))).alias("star"))
    dim = stars.select(F.col("star").alias("__s"), F.col("id").alias("star_id"))
    joined = lookup_join(items, dim, ["star"], ["__s"])
    return joined.select(F.col("id").cast("int").alias("media_id"), _required("star_id", "star").cast("int").alias("star_id"))
