"""Films followed across snapshot loads by their lasting key.

``films`` tables hold ``(load_id, pos, film_id)``: which film each bronze
record lists. Records without a film key are left out. The key and place of a
record are joined first, so texts are only read for the records that count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.parsing import coerce_decimal, coerce_int, to_int
from reelhouse.operators.joins import lookup_join
from reelhouse.operators.ordered import running_max_before
from reelhouse.plans.bronze import flatten_records, parse_fields

PLACE = ["load_id", "pos"]
SPAN = ("first_load_id", "last_load_id", "loads")


def film_loads(records: DataFrame, films: DataFrame) -> DataFrame:
    """``film_id, load_id, pos``: the first place at which each load lists each film."""
    keys = films.where(F.col("film_id").isNotNull()).select("film_id", *PLACE)
    return keys.join(records.select(*PLACE), PLACE, "left_semi").groupBy("film_id", "load_id").agg(F.min("pos").alias("pos"))


def merge_loads(known: DataFrame | None, new: DataFrame) -> DataFrame:
    """Both sets of ``film_loads`` as one; merging a load again changes nothing."""
    both = new if known is None else known.unionByName(new)
    return both.groupBy("film_id", "load_id").agg(F.min("pos").alias("pos"))


def newest_listings(records: DataFrame, loads: DataFrame) -> DataFrame:
    """``film_id``, ``load_id``, ``pos`` and the parsed fields of each film's newest listing among ``loads``."""
    newest = loads.groupBy("film_id").agg(F.max("load_id").alias("load_id"), F.max_by("pos", "load_id").alias("pos"))
    found = flatten_records(records).join(newest, PLACE).dropDuplicates(["film_id"])
    return parse_fields(found, keep=("film_id", *PLACE))


def merge_listings(known: DataFrame | None, new: DataFrame) -> DataFrame:
    """The newest of both listings per film, whichever was merged first."""
    if known is None:
        return new
    both = known.unionByName(new)
    row = F.struct(*both.columns)
    return both.groupBy("film_id").agg(F.max_by(row, F.struct("load_id", -F.col("pos"))).alias("row")).select("row.*")


def catalogue(listings: DataFrame, loads: DataFrame) -> DataFrame:
    """One row per film: the loads that list it, and the fields of its newest listing."""
    span = loads.groupBy("film_id").agg(
        F.min("load_id").alias("first_load_id"), F.max("load_id").alias("last_load_id"), F.count(F.lit(1)).alias("loads")
    )
    fields = [c for c in listings.columns if c not in ("film_id", *PLACE)]
    return listings.join(span, "film_id").select("film_id", *SPAN, *fields)


def snapshot_changes(records: DataFrame, films: DataFrame) -> DataFrame:
    """Votes and rating of each film in each load but its first, beside those of the load before."""
    listed = flatten_records(records).select(*PLACE, "No_of_Votes", "Viewer_Rating")
    keys = films.where(F.col("film_id").isNotNull()).select("film_id", *PLACE).distinct()
    texts = F.min_by(F.struct("No_of_Votes", "Viewer_Rating"), "pos")
    per_load = listed.join(keys, PLACE).groupBy("film_id", "load_id").agg(texts.alias("t"))
    typed = per_load.select(
        "film_id",
        "load_id",
        coerce_int("t.No_of_Votes").alias("no_of_votes"),
        coerce_decimal("t.Viewer_Rating", 2, 1).alias("viewer_rating"),
    )
    in_order = Window.partitionBy("film_id").orderBy("load_id")
    for column in ("load_id", "no_of_votes", "viewer_rating"):
        typed = typed.withColumn(f"previous_{column}", F.lag(column).over(in_order))
    return typed.where(F.col("previous_load_id").isNotNull()).select(
        "film_id",
        "load_id",
        "previous_load_id",
        "no_of_votes",
        "previous_no_of_votes",
        (F.col("no_of_votes").cast("bigint") - F.col("previous_no_of_votes")).alias("votes_change"),
        "viewer_rating",
        "previous_viewer_rating",
        (F.col("viewer_rating") - F.col("previous_viewer_rating")).cast("decimal(3,1)").alias("rating_change"),
    )


def chart_movements(records: DataFrame, films: DataFrame) -> DataFrame:
    """What changed in the ranked list between each load and the one before it.

    One row per load and film that either of the two lists: ``movement`` is
    ``entered``, ``left`` or ``stayed``, with the rank field in both loads and the
    places gained. A film listed twice in a load counts by its first place.
    """
    keys = films.where(F.col("film_id").isNotNull()).select("film_id", *PLACE)
    ranks = records.select(*PLACE, F.col("result.rank").alias("rank")).join(keys, PLACE)
    listed = ranks.groupBy("load_id", "film_id").agg(to_int(F.min_by("rank", "pos")).alias("rank"))
    loads = running_max_before(records.select("load_id").distinct(), "load_id", "load_id", "previous_load_id")
    steps = loads.where(F.col("previous_load_id").isNotNull())
    now = listed.join(steps, "load_id").select("load_id", "previous_load_id", "film_id", F.struct("rank").alias("now"), F.lit(None).alias("before"))
    then = listed.withColumnRenamed("load_id", "previous_load_id").join(steps, "previous_load_id")
    then = then.select("load_id", "previous_load_id", "film_id", F.lit(None).alias("now"), F.struct("rank").alias("before"))
    both = now.unionByName(then).groupBy("load_id", "previous_load_id", "film_id").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    movement = F.when(F.col("before").isNull(), "entered").when(F.col("now").isNull(), "left").otherwise("stayed")
    return both.select(
        "load_id",
        "previous_load_id",
        "film_id",
        movement.alias("movement"),
        F.col("now.rank").alias("rank"),
        F.col("before.rank").alias("previous_rank"),
        (F.col("before.rank").cast("bigint") - F.col("now.rank")).alias("places_gained"),
    )


def missing_keys(records: DataFrame, films: DataFrame, store) -> DataFrame:
    """Each record without a film key, with the number of films it could be and the film if that is one.

    Candidates are the films of keyed records with the same title and director, apart
    from case and spaces around them, and the same year. A record that lacks one of
    these has none. ``store`` computes a table once.
    """
    keys = films.where(F.col("film_id").isNotNull()).select(*PLACE, "film_id").distinct()
    name = lambda field: F.lower(F.trim(F.col(f"result.{field}")))
    about = records.select(*PLACE, name("Series_Title").alias("title"), name("Director").alias("director"), coerce_int("result.Released_Year").alias("year"))
    fields = ["title", "director", "year"]
    judged = store(about.dropDuplicates(PLACE).join(keys, PLACE, "left"))
    known = judged.where("film_id is not null").dropna(subset=fields).groupBy(*fields, "film_id").count()
    known = store(known.groupBy(*[F.col(f).alias(f"__{f}") for f in fields]).agg(F.count(F.lit(1)).alias("candidates"), F.min("film_id").alias("found")))
    open_ = lookup_join(judged.where("film_id is null").drop("film_id"), known, fields, [f"__{f}" for f in fields])
    return open_.select(*PLACE, F.coalesce("candidates", F.lit(0)).alias("candidates"), F.when(F.col("candidates") == 1, F.col("found")).alias("film_id"))


DESCRIPTION = ("title", "released_year", "certificate", "viewer_rating", "meta_score", "director")


def descriptions(records: DataFrame, loads: DataFrame) -> DataFrame:
    """``film_id``, ``load_id``, ``pos`` and the parsed description of every listing in ``loads``."""
    listed = flatten_records(records).dropDuplicates(PLACE).join(loads, PLACE)
    return parse_fields(listed, keep=("film_id", *PLACE)).select("film_id", *PLACE, *DESCRIPTION)


def merge_descriptions(known: DataFrame | None, new: DataFrame) -> DataFrame:
    """Both sets of descriptions as one row per film and load; merging a load again changes nothing."""
    both = new if known is None else known.unionByName(new)
    return both.groupBy("film_id", "load_id").agg(F.min(F.struct("pos", *DESCRIPTION)).alias("d")).select("film_id", "load_id", "d.*")


def versions(listed: DataFrame) -> DataFrame:
    """One row per stretch of loads that describe a film alike: its first load, the next version's, and their number."""
    in_order = Window.partitionBy("film_id").orderBy("load_id")
    told = listed.select("film_id", "load_id", F.struct(*DESCRIPTION).alias("told"))
    starts = F.coalesce(~F.col("told").eqNullSafe(F.lag("told").over(in_order)), F.lit(True)).cast("int")
    numbered = told.withColumn("starts", starts).withColumn("version", F.sum("starts").over(in_order))
    spans = numbered.groupBy("film_id", "version").agg(
        F.min("load_id").alias("first_load_id"), F.count(F.lit(1)).alias("listings"), F.min("told").alias("told")
    )
    following = F.lead("first_load_id").over(Window.partitionBy("film_id").orderBy("version"))
    return spans.select("film_id", "first_load_id", following.alias("next_load_id"), "listings", "told.*")
