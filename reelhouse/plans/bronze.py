"""Bronze layer: raw records, their positions, typed fields, and the audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import parsing as P
from reelhouse.operators.keys import assign_dense_ids
from reelhouse.schemas import FACT_TYPES, RECORD_FIELDS


def flatten_records(records: DataFrame) -> DataFrame:
    """``(load_id, pos, result)`` to ``load_id, pos`` and the 17 fields as columns."""
    return records.select("load_id", "pos", *[F.col(f"result.{f}").alias(f) for f in RECORD_FIELDS])


def number_records(flat: DataFrame) -> DataFrame:
    """Add ``id``: the 1-based place of each row in ``(load_id, pos)`` order.

    Ids are dense; copies of a position (a row delivered twice) take
    consecutive ids, in no particular order since they are identical. The
    rank field plays no part.

    The order is made total by the row's place in the scan, so that the copies
    of one position can be spread over tasks, however many they are.
    """
    scanned = flat.withColumn("__scan", F.monotonically_increasing_id())
    return assign_dense_ids(scanned, ["load_id", "pos", "__scan"]).drop("__scan").withColumn("id", F.col("id").cast("int"))


def parse_fields(
    flat: DataFrame, keep: tuple[str, ...] = ("load_id", "pos"), types: tuple[tuple[str, str], ...] = FACT_TYPES
) -> DataFrame:
    """Typed, renamed record fields: strict rank, runtime and revenue, which must
    fit the fact's ``types``; lenient year, score, votes and rating. Star and genre
    fields are left out."""
    of = dict(types)
    return flat.select(
        *keep,
        P.to_int("rank", "rank", of["rank"]).alias("rank"),
        F.col("Series_Title").alias("title"),
        P.coerce_int("Released_Year").alias("released_year"),
        F.col("Poster_Link").alias("poster_link"),
        F.col("Certificate").alias("certificate"),
        P.parse_leading_int("Runtime", "runtime", of["runtime_minutes"]).alias("runtime_minutes"),
        P.coerce_decimal("Viewer_Rating", 2, 1, "rating").alias("viewer_rating"),
        F.col("Overview").alias("overview"),
        P.coerce_int("Meta_score").alias("meta_score"),
        F.col("Director").alias("director"),
        P.coerce_int("No_of_Votes").alias("no_of_votes"),
        P.parse_grouped_int("Gross", "revenue", of["gross_revenue_usd"]).alias("gross_revenue_usd"),
    )


def set_aside_unreadable(flat: DataFrame, types: tuple[tuple[str, str], ...] = FACT_TYPES) -> tuple[DataFrame, DataFrame]:
    """The records whose fields all fit a fact of ``types``, and the fields that keep the others out.

    A rank, runtime or revenue is unreadable when it is not null and the strict
    parser of that field would fail on it; a rating when it is too large for its
    column. The second table has ``load_id``, ``pos``, ``column_name`` and ``value``, one
    row per unreadable field.
    """
    of = dict(types)
    rating = F.round(P.exact_number("Viewer_Rating"), 1)
    unreadable = {
        "rank": F.col("rank").try_cast(of["rank"]).isNull(),
        "Runtime": P.leading_int_text("Runtime").try_cast(of["runtime_minutes"]).isNull(),
        "Viewer_Rating": rating.isNotNull() & rating.try_cast(of["viewer_rating"]).isNull(),
        "Gross": P.grouped_int_text("Gross").try_cast(of["gross_revenue_usd"]).isNull(),
    }
    cells = [F.when(F.col(c).isNotNull() & bad, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))) for c, bad in unreadable.items()]
    judged = flat.withColumn("__unreadable", F.array_compact(F.array(*cells)))
    kept = judged.where(F.size("__unreadable") == 0).drop("__unreadable")
    return kept, judged.select("load_id", "pos", F.inline("__unreadable"))


def wide_parsed_values(flat: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Parsed numbers in wide types (64-bit integers, exact decimals) that never fail.

    Junk runtime or revenue counts as missing here. Used to report values
    that parse but would not fit the silver types.
    """
    return flat.select(
        *keep,
        F.col("rank").try_cast("bigint").alias("rank"),
        P.coerce_long("Released_Year").alias("released_year"),
        P.leading_int_text("Runtime").try_cast("bigint").alias("runtime_minutes"),
        P.coerce_long("Meta_score").alias("meta_score"),
        P.coerce_long("No_of_Votes").alias("no_of_votes"),
        P.grouped_int_text("Gross").try_cast("bigint").alias("gross_revenue_usd"),
        P.exact_number("Viewer_Rating").alias("viewer_rating"),
    )


def invalid_strict_values(flat: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """``(keep..., column_name, value)`` for Runtime and Gross texts the strict parsers reject.

    A Runtime is valid when null or an integer followed by a space (``"142 min"``);
    a Gross is valid when null or, without commas, a 32-bit integer.
    """
    rt = F.col("Runtime")
    rt_ok = rt.isNull() | (F.instr(rt, " ") > 0) & P.leading_int_text(rt).try_cast("int").isNotNull()
    gr = F.col("Gross")
    gr_ok = gr.isNull() | P.grouped_int_text(gr).try_cast("int").isNotNull()
    cells = F.array(
        F.when(~rt_ok, F.struct(F.lit("Runtime").alias("column_name"), rt.alias("value"))),
        F.when(~gr_ok, F.struct(F.lit("Gross").alias("column_name"), gr.alias("value"))),
    )
    return flat.select(*keep, F.explode(F.array_compact(cells)).alias("__c")).select(*keep, "__c.*")
