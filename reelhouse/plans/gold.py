"""Gold layer: the flat mart, director tables and genre metrics.

Inputs follow the silver model: a fact with ``id``, ``certificate_id`` and
``director_id``; bridges ``(media_id, genre_id)`` and ``(media_id, star_id)``;
name tables ``(id, <name>)``. They work the same on int or bigint ids.

The mart repeats a title once per genre row and star row, so names are
attached to the fact and to each bridge before the fan-out; the three are
then joined on the title id, which partitions the fact and both bridges the
same way. The mart's median revenue is weighted by each title's fan-out; it
is computed exactly from the fact and the bridge counts, without building the
mart, and added to every row as a constant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.rounding import (
    mean_half_even_int,
    mean_half_up_decimal,
    median_half_even_int,
    median_truncated_decimal,
)
from reelhouse.operators import approx
from reelhouse.operators.joins import lookup_join
from reelhouse.operators.keys import assign_ranks
from reelhouse.sources.work import materialize
from reelhouse.operators.quantiles import weighted_median
from reelhouse.schemas import MART_COLUMNS


def _names(table: DataFrame, name_col: str, id_as: str, name_as: str) -> DataFrame:
    return table.select(F.col("id").alias(id_as), F.col(name_col).alias(name_as))


def _bridge_counts(bridge: DataFrame, as_: str) -> DataFrame:
    return bridge.groupBy(F.col("media_id").alias("__mid")).agg(F.count(F.lit(1)).alias(as_))


def mart_fanout(facts: DataFrame, genre_bridge: DataFrame, star_bridge: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per title: ``id``, the fact's columns ``keep``, ``genre_rows, star_rows, mart_rows = max(1, g) * max(1, s)``.

    Every bridge row counts (a repeated pair counts twice); bridge rows of
    unknown titles are ignored. Bridge counts are partial aggregates, so each
    side is reduced to one row per title before the joins.
    """
    g = _bridge_counts(genre_bridge, "genre_rows")
    s = _bridge_counts(star_bridge, "star_rows")
    ids = facts.select("id", *keep)
    out = ids.join(g, ids["id"] == g["__mid"], "left").drop("__mid")
    out = out.join(s, out["id"] == s["__mid"], "left").drop("__mid")
    gr = F.coalesce(F.col("genre_rows"), F.lit(0)).cast("bigint")
    sr = F.coalesce(F.col("star_rows"), F.lit(0)).cast("bigint")
    return out.select(
        "id",
        *keep,
        gr.alias("genre_rows"),
        sr.alias("star_rows"),
        (F.greatest(gr, F.lit(1)) * F.greatest(sr, F.lit(1))).alias("mart_rows"),
    )


def mart_median(facts: DataFrame, genre_bridge: DataFrame, star_bridge: DataFrame) -> tuple[float | None, int, int]:
    """``(median, mart_rows, counted_rows)`` of revenue over the mart's rows.

    Each title with revenue counts once per mart row it produces.
    """
    # Two numbers per title: computed once, then read for the totals and each pass of the median.
    weighted = materialize(mart_fanout(facts, genre_bridge, star_bridge, ("gross_revenue_usd",)).select("gross_revenue_usd", "mart_rows"))
    totals = weighted.agg(
        F.sum("mart_rows").alias("mart_rows"),
        F.sum(F.when(F.col("gross_revenue_usd").isNotNull(), F.col("mart_rows"))).alias("counted"),
    ).first()
    median, _ = weighted_median(weighted, "gross_revenue_usd", "mart_rows")
    return median, int(totals["mart_rows"] or 0), int(totals["counted"] or 0)


def mart_median_frame(facts: DataFrame, genre_bridge: DataFrame, star_bridge: DataFrame) -> DataFrame:
    spark = facts.sparkSession
    median, mart_rows, counted = mart_median(facts, genre_bridge, star_bridge)
    return spark.createDataFrame(
        [(median, mart_rows, counted)],
        "median_gross_revenue_usd double, mart_rows bigint, counted_rows bigint",
    )


def per_title_median_frame(facts: DataFrame) -> DataFrame:
    """Median revenue counting each title once: ``median_gross_revenue_usd, titles_counted``."""
    median, n = weighted_median(facts, "gross_revenue_usd")
    return facts.sparkSession.createDataFrame([(median, n)], "median_gross_revenue_usd double, titles_counted bigint")


def flat_mart(
    facts: DataFrame,
    genre_bridge: DataFrame,
    star_bridge: DataFrame,
    genre_names: DataFrame,
    star_names: DataFrame,
    director_names: DataFrame,
    certificate_names: DataFrame,
    median: float | None = None,
) -> DataFrame:
    """One row per title, genre row and star row, names attached, plus the
    fan-out-weighted median revenue and a revenue flag.

    A title with no genre (or star) rows keeps one row with a null genre (or
    star). ``median`` may be passed when already known.
    """
    if median is None:
        median, _, _ = mart_median(facts, genre_bridge, star_bridge)
    certs = _names(certificate_names, "certificate", "__cid", "certificate")
    dirs = _names(director_names, "director", "__did", "director")
    named = lookup_join(facts, certs, ["certificate_id"], ["__cid"]).drop("__cid")
    named = lookup_join(named, dirs, ["director_id"], ["__did"]).drop("__did")

    genres = _names(genre_names, "genre", "__gid", "genre")
    g = lookup_join(genre_bridge, genres, ["genre_id"], ["__gid"])
    g = g.select(F.col("media_id").alias("__gmid"), "genre")
    stars = _names(star_names, "star", "__sid", "star")
    s = lookup_join(star_bridge, stars, ["star_id"], ["__sid"])
    s = s.select(F.col("media_id").alias("__smid"), "star")

    mart = named.join(g, named["id"] == g["__gmid"], "left").drop("__gmid")
    mart = mart.join(s, mart["id"] == s["__smid"], "left").drop("__smid")
    mart = mart.withColumn("median_gross_revenue_usd", F.lit(median).cast("double")).withColumn(
        "gross_given", F.col("gross_revenue_usd").isNotNull()
    )
    return mart.select(*MART_COLUMNS)


def director_metrics(facts: DataFrame) -> DataFrame:
    """Per non-null ``director_id``: mean revenue and critic score (halves to
    even) and the exact mean rating rounded once to one decimal, halves up."""
    return (
        facts.where(F.col("director_id").isNotNull())
        .groupBy("director_id")
        .agg(
            mean_half_even_int("gross_revenue_usd").alias("mean_gross_revenue_usd"),
            mean_half_up_decimal("viewer_rating", 2, 1).alias("mean_viewer_rating"),
            mean_half_even_int("meta_score").alias("mean_meta_score"),
        )
    )


def member_metrics(facts: DataFrame, bridge: DataFrame, member_col: str, names: DataFrame, name_col: str) -> DataFrame:
    """Per member of a bridge (a star, say): its name, the number of bridge
    rows joined to titles, and the director-metric means over those titles.

    Each bridge row counts, so a repeated pair counts twice; bridge rows of
    unknown titles are left out.
    """
    cols = facts.select(F.col("id").alias("__id"), "gross_revenue_usd", "viewer_rating", "meta_score")
    rows = bridge.select("media_id", member_col).join(cols, F.col("media_id") == F.col("__id")).drop("__id")
    per_member = rows.groupBy(member_col).agg(
        F.count(F.lit(1)).alias("titles"),
        mean_half_even_int("gross_revenue_usd").alias("mean_gross_revenue_usd"),
        mean_half_up_decimal("viewer_rating", 2, 1).alias("mean_viewer_rating"),
        mean_half_even_int("meta_score").alias("mean_meta_score"),
    )
    named = lookup_join(per_member, _names(names, name_col, "__nid", name_col), [member_col], ["__nid"]).drop("__nid")
    return named.select(member_col, name_col, "titles", "mean_gross_revenue_usd", "mean_viewer_rating", "mean_meta_score")


def director_order() -> list:
    """Published order of directors: rounded mean rating, then mean revenue,
    both descending with nulls last."""
    return [F.col("mean_viewer_rating").desc_nulls_last(), F.col("mean_gross_revenue_usd").desc_nulls_last()]


def director_leaderboard(facts: DataFrame, director_names: DataFrame) -> DataFrame:
    """Director metrics with names and a shared ``place``: by rounded mean
    rating, then mean revenue, both descending with nulls last."""
    metrics = director_metrics(facts)
    names = _names(director_names, "director", "__did", "director")
    named = lookup_join(metrics, names, ["director_id"], ["__did"]).drop("__did")
    ranked = assign_ranks(named, ["mean_viewer_rating", "mean_gross_revenue_usd"], director_order(), "place")
    return ranked.select("place", "director_id", "director", "mean_gross_revenue_usd", "mean_viewer_rating", "mean_meta_score")


def _genre_rows(facts: DataFrame, genre_bridge: DataFrame, genre_names: DataFrame) -> DataFrame:
    cols = facts.select(F.col("id").alias("__id"), "runtime_minutes", "gross_revenue_usd", "viewer_rating", "meta_score", "no_of_votes")
    rows = genre_bridge.select("media_id", "genre_id").join(cols, F.col("media_id") == F.col("__id")).drop("__id")
    names = _names(genre_names, "genre", "__gid", "genre")
    return lookup_join(rows, names, ["genre_id"], ["__gid"]).drop("__gid")


def genre_measures() -> list[Column]:
    """The measures of a genre over rows of its titles that carry ``genre`` and the parsed fields."""
    return [
        mean_half_even_int("runtime_minutes").alias("mean_runtime_minutes"),
        F.sum(F.col("gross_revenue_usd").cast("bigint")).alias("total_gross_revenue_usd"),
        median_truncated_decimal("viewer_rating", 2, 1).alias("median_viewer_rating"),
        median_half_even_int("meta_score").alias("median_meta_score"),
        F.sum(F.col("no_of_votes").cast("bigint")).alias("total_votes"),
        F.count("genre").cast("int").alias("genre_count_in_dataset"),
    ]


def genre_metrics(facts: DataFrame, genre_bridge: DataFrame, genre_names: DataFrame) -> DataFrame:
    """Per ``genre_id`` over its titles (each bridge row counts): mean runtime,
    total revenue and votes, median rating and critic score, and count.

    Medians are exact: ratings and scores have few distinct values, so the
    per-group value counts stay small however many rows a genre has.
    """
    rows = _genre_rows(facts, genre_bridge, genre_names)
    return rows.groupBy("genre_id").agg(
        F.min("genre").alias("genre"),
        *genre_measures(),
    )


def approx_genre_medians(facts: DataFrame, genre_bridge: DataFrame, genre_names: DataFrame) -> DataFrame:
    rows = _genre_rows(facts, genre_bridge, genre_names)
    return rows.groupBy("genre_id").agg(
        F.min("genre").alias("genre"),
        F.count("viewer_rating").alias("n_ratings"),
        F.count("meta_score").alias("n_scores"),
        approx.approx_median("viewer_rating").cast("decimal(2,1)").alias("approx_median_viewer_rating"),
        approx.approx_median("meta_score").cast("int").alias("approx_median_meta_score"),
    )


def approx_mart_median(facts: DataFrame, genre_bridge: DataFrame, star_bridge: DataFrame, error: float = 1e-4) -> DataFrame:
    """Approximate fan-out-weighted median revenue with a rank error of at most
    ``error`` of the weight, and the exact counted weight."""
    weighted = materialize(mart_fanout(facts, genre_bridge, star_bridge, ("gross_revenue_usd",)).select("gross_revenue_usd", "mart_rows"))
    median, counted = weighted_median(weighted, "gross_revenue_usd", "mart_rows", error)
    return facts.sparkSession.createDataFrame(
        [(None if median is None else int(median), counted)], "approx_median_gross_revenue_usd int, counted_rows bigint"
    )


def null_key_groups(facts: DataFrame, genre_bridge: DataFrame) -> DataFrame:
    """Titles left out of the grouped metrics: no director, no genre row, or both."""
    has_genre = genre_bridge.select(F.col("media_id").alias("__mid")).distinct().withColumn("__has", F.lit(True))
    joined = facts.select("id", "title", "director_id").join(has_genre, F.col("id") == F.col("__mid"), "left")
    out = joined.select(
        "id",
        "title",
        F.col("director_id").isNull().alias("no_director"),
        F.col("__has").isNull().alias("no_genre"),
    )
    return out.where(F.col("no_director") | F.col("no_genre"))

