"""The title catalogue's jobs and queries, each a function of ``(spark, folder)``.

``folder`` holds the input tables as ``<name>.parquet``: the bronze feed
(``payload_landings``, ``media_records``, ``ingest_log``) and the published
silver model (``title_facts``, ``title_genres``, ``title_stars`` and the four
name tables). Jobs that write tables put them in a lasting warehouse under the
session's shared folder (see ``job_warehouse``) and return what they wrote,
read back; read-only queries return a lazy DataFrame.
"""

from __future__ import annotations

import zlib
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions.parsing import (
    coerce_decimal,
    coerce_int,
    exact_number,
    parse_double,
    parse_grouped_int,
    parse_leading_int,
)
from reelhouse.operators import approx
from reelhouse.operators.constraints import foreign_key_violations, key_violations, range_violations, unique_violations
from reelhouse.operators.distances import distances
from reelhouse.operators.joins import lookup_join
from reelhouse.operators.keys import unique_id_lookup
from reelhouse.sources.work import materialize, work_scope
from reelhouse.operators.ordered import running_max_before
from reelhouse.operators.profiling import column_summary, null_counts, repeats, value_counts
from reelhouse.operators.reshape import rows_where
from reelhouse.plans import bronze, checks, films, gold, refresh, repair, silver
from reelhouse.plans.bronze import number_records
from reelhouse.schemas import RECORD_FIELDS, STAR_FIELDS, TABLE_SPECS, table_schema
from reelhouse.session import shared_root
from reelhouse.sources import landings as L
from reelhouse.sources.tables import read_silver_model, read_table, stream_path
from reelhouse.sources.warehouse import CheckFailed, Warehouse, new_run_id, row_counts
from reelhouse.streaming.genres import read_genre_metrics, read_record_stream, start_genre_metrics
from reelhouse.streaming.landings import (
    read_daily_counts,
    read_landing_stream,
    run_to_end,
    start_audit,
    start_daily_counts,
    start_ingest,
)

COUNTS_SCHEMA = "layer string, table_name string, row_count bigint"


# -- inputs and outputs -----------------------------------------------------


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "media_records")


def _flat(spark: SparkSession, folder: str) -> DataFrame:
    return bronze.flatten_records(_records(spark, folder))


def _landings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "payload_landings")


def _model(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return read_silver_model(spark, folder)


def job_warehouse(spark: SparkSession, folder: str, job: str) -> Warehouse:
    """The lasting warehouse of ``job`` for the tables of ``folder``.

    It is the same place under the shared folder on every call, so a later run
    replaces what readers find there:
    ``job_warehouse(spark, folder, "flat_mart").read("gold", "media_flat_mart")``.
    """
    place = folder.rstrip("/")
    return Warehouse(spark, f"{shared_root(spark)}/reelhouse/{job}/{place.rsplit('/', 1)[-1]}-{zlib.crc32(place.encode()):08x}")


def new_warehouse(spark: SparkSession, job: str) -> Warehouse:
    """A fresh warehouse for one run of ``job`` under the shared folder."""
    return Warehouse(spark, f"{shared_root(spark)}/reelhouse/{job}/{new_run_id()}")


def _stage_and_publish(spark: SparkSession, folder: str, job: str, layer: str, tables: dict, make_checks) -> dict[str, DataFrame]:
    """Build and write ``tables`` (name to a function returning the DataFrame)
    into one new stage, check the written copies, publish. Work tables made
    while building are removed once everything is written."""
    stage = job_warehouse(spark, folder, job).stage(layer)
    try:
        with work_scope(spark):
            written = {name: stage.write(name, build()) for name, build in tables.items()}
        stage.publish(make_checks(written))
    except BaseException:
        stage.discard()
        raise
    return written


def _dimension_checks(name: str, value_col: str):
    return lambda t: {
        f"{name}:primary_key": key_violations(t[name], ["id"]),
        f"{name}:unique_name": unique_violations(t[name], value_col),
    }


# -- bronze -----------------------------------------------------------------


def ingest_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze load of the landed responses: one raw record row per result element."""
    wh = job_warehouse(spark, folder, "ingest_payloads")
    t = refresh.load_bronze(wh, _landings(spark, folder))
    return bronze.flatten_records(t["raw_ranked_media_data"]).withColumnRenamed("load_id", "landing_id")


def payload_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Landings the bronze load sets aside, with the reason, written beside bronze."""
    wh = job_warehouse(spark, folder, "payload_quarantine")
    return refresh.load_bronze(wh, _landings(spark, folder))["quarantined_landings"]


def latest_arrival(landings: DataFrame):
    """The load time used when none is given: the newest landing's arrival time."""
    return landings.agg(F.max("received_at")).first()[0]


def ingestion_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The ingestion log with the audit row of a new bronze load appended."""
    landings = _landings(spark, folder)
    wh = job_warehouse(spark, folder, "ingestion_audit")
    wh.seed_audit_log(read_table(spark, folder, "ingest_log"))
    refresh.load_bronze(wh, landings, source="catalogue feed", loaded_at=latest_arrival(landings))
    return wh.audit_log()


def audit_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each load's logged row count against the bronze rows stored for it."""
    log = read_table(spark, folder, "ingest_log").select("load_id", F.col("row_count").alias("logged_rows"))
    stored = _records(spark, folder).groupBy("load_id").agg(F.count(F.lit(1)).alias("stored_rows"))
    joined = log.join(stored, "load_id", "full_outer")
    stored_rows = F.coalesce(F.col("stored_rows"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("logged_rows").isNull(), F.lit("missing_log"))
        .when(stored_rows == 0, F.lit("missing_records"))
        .when(F.col("logged_rows") == stored_rows, F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return joined.select("load_id", F.col("logged_rows").cast("int"), stored_rows.alias("stored_rows"), status.alias("status"))


def audit_out_of_order(spark: SparkSession, folder: str) -> DataFrame:
    """Audit rows logged late: earlier than some row with a smaller load id."""
    log = read_table(spark, folder, "ingest_log").select("load_id", "loaded_at")
    with_prev = running_max_before(log, "load_id", "loaded_at", "previous_max_loaded_at")
    return with_prev.where(F.col("loaded_at") < F.col("previous_max_loaded_at"))


def flatten_records(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows with the nested record lifted to 17 text columns."""
    return _flat(spark, folder)


def redelivered_records(spark: SparkSession, folder: str) -> DataFrame:
    """Positions delivered more than once within a load, and whether the copies agree."""
    return (
        _records(spark, folder)
        .groupBy("load_id", "pos")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("result").alias("__lo"), F.max("result").alias("__hi"))
        .where(F.col("copies") > 1)
        .select("load_id", "pos", "copies", F.col("__lo").eqNullSafe(F.col("__hi")).alias("identical"))
    )


def payload_field_types(spark: SparkSession, folder: str) -> DataFrame:
    """JSON value kinds per record field in the good landings."""
    return L.field_kinds(_landings(spark, folder))


def profile_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Runtime and revenue texts in landed records that the strict parsers reject."""
    recs = L.records_from_landings(_landings(spark, folder))
    return bronze.invalid_strict_values(recs, ("landing_id", "pos"))


def type_range_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Landed values that parse but do not fit their silver column types."""
    recs = L.records_from_landings(_landings(spark, folder))
    wide = bronze.wide_parsed_values(recs, ("landing_id", "pos"))
    return range_violations(
        wide,
        int_cols=("rank", "released_year", "runtime_minutes", "meta_score", "no_of_votes", "gross_revenue_usd"),
        decimal_limits={"viewer_rating": 10},
        keep=("landing_id", "pos"),
    )


# -- parsing ------------------------------------------------------------------


def parse_runtime(spark: SparkSession, folder: str) -> DataFrame:
    """Runtime text before the first space as whole minutes; any junk fails the job."""
    return _flat(spark, folder).select("load_id", "pos", parse_leading_int("Runtime", "runtime").alias("runtime_minutes"))


def parse_gross(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue text without commas as a 32-bit integer; junk or overflow fails the job."""
    return _flat(spark, folder).select("load_id", "pos", parse_grouped_int("Gross", "revenue").alias("gross_revenue_usd"))


def parse_lenient_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Year, critic score and votes as whole 32-bit numbers, junk as null."""
    return _flat(spark, folder).select(
        "load_id",
        "pos",
        coerce_int("Released_Year").alias("released_year"),
        coerce_int("Meta_score").alias("meta_score"),
        coerce_int("No_of_Votes").alias("no_of_votes"),
    )


def parse_rating(spark: SparkSession, folder: str) -> DataFrame:
    """The rating to one decimal, junk as null; a rating of 10.0 or more fails the job."""
    return _flat(spark, folder).select("load_id", "pos", coerce_decimal("Viewer_Rating", 2, 1).alias("viewer_rating"))


def parse_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every record field typed and renamed by its parsing rule, before key lookups."""
    return bronze.parse_fields(_flat(spark, folder))


def record_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's 1-based place in (load, position) order: the fact id, not the rank."""
    return number_records(_records(spark, folder).select("load_id", "pos")).select("load_id", "pos", "id")


def split_genres(spark: SparkSession, folder: str) -> DataFrame:
    """One row per item of the exact comma-space split of each genre list."""
    return silver.genre_items(_flat(spark, folder))


def star_slots(spark: SparkSession, folder: str) -> DataFrame:
    """One row per filled star slot, with its slot number."""
    return silver.star_slots(_flat(spark, folder)).select("load_id", "pos", F.col("slot").cast("int"), "star")


def distinct_cast_names(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct names found in any star slot."""
    return silver.star_slots(_flat(spark, folder)).select("star").distinct()


def filter_rating_range(spark: SparkSession, folder: str, above: float = 1, under: float = 11) -> DataFrame:
    """Records whose leniently parsed rating lies strictly between the bounds."""
    rating = F.when(exact_number("Viewer_Rating").isNotNull(), parse_double("Viewer_Rating"))
    rated = _flat(spark, folder).select("load_id", "pos", rating.alias("rating"))
    return rated.where((F.col("rating") > above) & (F.col("rating") < under))


# -- profiling ------------------------------------------------------------------


def profile_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each title, certificate and whole genre text occurs."""
    return value_counts(_flat(spark, folder), ["Series_Title", "Certificate", "Genre"])


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw column: its type, non-null count and the row count."""
    return column_summary(_flat(spark, folder))


def profile_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per record field."""
    return null_counts(_flat(spark, folder), RECORD_FIELDS)


def profile_duplicate_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose title already appeared on an earlier record."""
    flat = _flat(spark, folder).select("load_id", "pos", "Series_Title")
    return repeats(flat, "Series_Title", ["load_id", "pos"])


def title_lookup(spark: SparkSession, folder: str, title: str | None = None) -> DataFrame:
    """All records with one title; by default the catalogue's most repeated title."""
    flat = _flat(spark, folder)
    if title is None:
        top = (
            flat.where(F.col("Series_Title").isNotNull())
            .groupBy("Series_Title")
            .count()
            .orderBy(F.desc("count"), "Series_Title")
            .first()
        )
        title = top["Series_Title"] if top else None
    return rows_where(flat, "Series_Title", title)


def preview_records(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The first ``n`` records in payload order (a per-partition top-n, then a merge)."""
    return _flat(spark, folder).orderBy("load_id", "pos").limit(n)


def load_rank_order(spark: SparkSession, folder: str) -> DataFrame:
    """Per load: how many records carry a rank other than their payload place (``pos + 1``).

    Fact ids follow payload order, not rank, because some loads list records
    out of rank order; this shows which loads do. A rank that is not a whole
    number counts as out of order.
    """
    flat = _flat(spark, folder)
    rank = F.col("rank").try_cast("bigint")
    off = rank.isNull() | (rank != F.col("pos") + 1)
    return (
        flat.groupBy("load_id")
        .agg(F.count(F.lit(1)).alias("records"), F.count_if(off).alias("rank_mismatches"))
        .withColumn("in_rank_order", F.col("rank_mismatches") == 0)
    )


def profile_genre_items(spark: SparkSession, folder: str) -> DataFrame:
    """How often each single genre item occurs after splitting."""
    items = silver.genre_items(_flat(spark, folder))
    return items.groupBy("genre").agg(F.count(F.lit(1)).alias("item_count")).orderBy(F.desc("item_count"), "genre")


def preferred_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Titles, directors and stars written in several ways, each with its most frequent spelling."""
    kinds = {"Series_Title": "title", "Director": "director", **dict.fromkeys(STAR_FIELDS, "star")}
    texts = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).alias("spelling")) for c, kind in kinds.items()])
    counts = (
        _flat(spark, folder)
        .select(F.explode(texts).alias("t"))
        .select("t.*")
        .where(F.col("spelling").isNotNull())
        .groupBy("kind", "spelling")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    same_name = Window.partitionBy("kind", F.lower(F.trim("spelling")))
    best = F.min(F.struct(-F.col("occurrences"), F.col("spelling").alias("text"))).over(same_name)
    return (
        counts.withColumn("preferred", best["text"])
        .where(F.col("spelling") != F.col("preferred"))
        .select("kind", "spelling", "preferred", "occurrences")
    )


# -- films across loads ---------------------------------------------------------


def film_catalogue_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the snapshot loads into the lasting film catalogue; the newest listing of a film wins.

    The catalogue is kept in this job's warehouse, where later runs find it.
    One merge at a time is assumed; readers see the old or the new catalogue.
    """
    wh = job_warehouse(spark, folder, "film_catalogue_merge")
    run = wh.latest_run("gold")
    known = {n: wh.read("gold", n, run) if run else None for n in ("film_loads", "film_listings")}
    records = _records(spark, folder)
    with wh.publishing() as stage, work_scope(spark):
        gold_stage = stage("gold")
        new = materialize(films.film_loads(records, read_table(spark, folder, "record_films")))
        loads = gold_stage.write("film_loads", films.merge_loads(known["film_loads"], new))
        newest = films.merge_listings(known["film_listings"], films.newest_listings(records, new))
        listings = gold_stage.write("film_listings", newest)
        merged = gold_stage.write("film_catalogue", films.catalogue(listings, loads))
        gold_stage.require({"film_catalogue:primary_key": key_violations(merged, ["film_id"])})
    return merged


def title_snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How each film's votes and rating moved between consecutive loads that list it."""
    return films.snapshot_changes(_records(spark, folder), read_table(spark, folder, "record_films"))


def chart_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Films that entered, left or stayed in the ranked list from each load to the next, and the places they moved."""
    return films.chart_movements(_records(spark, folder), read_table(spark, folder, "record_films"))


def complete_film_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The film of each record without a film key, where title, director and year leave one.

    The known keys and those found are published together as ``record_films``.
    """
    keys = read_table(spark, folder, "record_films")
    found = materialize(films.missing_keys(_records(spark, folder), keys, store=materialize))
    added = found.where(F.col("film_id").isNotNull()).select("load_id", "pos", "film_id")
    with job_warehouse(spark, folder, "complete_film_keys").publishing() as stage:
        stage("silver").write("record_films", keys.where(F.col("film_id").isNotNull()).select("load_id", "pos", "film_id").unionByName(added))
    return found


def film_history(spark: SparkSession, folder: str) -> DataFrame:
    """How each film was described from which load to which.

    The listings seen so far are kept in this job's warehouse beside the history, so
    that a load older than those can still split or join versions.
    """
    wh = job_warehouse(spark, folder, "film_history")
    run = wh.latest_run("gold")
    known = wh.read("gold", "film_descriptions", run) if run else None
    records = _records(spark, folder)
    with wh.publishing() as stage:
        gold_stage = stage("gold")
        loads = films.film_loads(records, read_table(spark, folder, "record_films"))
        listed = gold_stage.write("film_descriptions", films.merge_descriptions(known, films.descriptions(records, loads)))
        history = gold_stage.write("film_history", films.versions(listed))
        gold_stage.require({"film_history:primary_key": key_violations(history, ["film_id", "first_load_id"])})
    return history


# -- silver from records ------------------------------------------------------


def dim_directors(spark: SparkSession, folder: str) -> DataFrame:
    """Director dimension with ids in order of first appearance, written after its checks."""
    t = {"directors": lambda: silver.directors_dimension(_flat(spark, folder))}
    return _stage_and_publish(spark, folder, "dim_directors", "silver", t, _dimension_checks("directors", "director"))["directors"]


def dim_certificates(spark: SparkSession, folder: str) -> DataFrame:
    """Certificate dimension with ids in order of first appearance, written after its checks."""
    t = {"certificates": lambda: silver.certificates_dimension(_flat(spark, folder))}
    return _stage_and_publish(spark, folder, "dim_certificates", "silver", t, _dimension_checks("certificates", "certificate"))["certificates"]


def dim_stars(spark: SparkSession, folder: str) -> DataFrame:
    """Star dimension with ids given column by column, written after its checks."""
    t = {"stars": lambda: silver.stars_dimension(_flat(spark, folder))}
    return _stage_and_publish(spark, folder, "dim_stars", "silver", t, _dimension_checks("stars", "star"))["stars"]


def dim_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Genre dimension with ids in order of first appearance, written after its checks."""
    t = {"genres": lambda: silver.genres_dimension(_flat(spark, folder))}
    return _stage_and_publish(spark, folder, "dim_genres", "silver", t, _dimension_checks("genres", "genre"))["genres"]


def silver_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """All four dimensions written and published together, as tagged rows."""
    flat = _flat(spark, folder)
    t = {
        "directors": lambda: silver.directors_dimension(flat),
        "certificates": lambda: silver.certificates_dimension(flat),
        "stars": lambda: silver.stars_dimension(flat),
        "genres": lambda: silver.genres_dimension(flat),
    }

    def make_checks(w):
        out = {}
        for name, col in (("directors", "director"), ("certificates", "certificate"), ("stars", "star"), ("genres", "genre")):
            out.update(_dimension_checks(name, col)(w))
        return out

    w = _stage_and_publish(spark, folder, "silver_dimensions", "silver", t, make_checks)
    return reduce(
        lambda a, b: a.unionByName(b),
        [
            w[name].select(F.lit(name).alias("dimension"), "id", F.col(col).alias("value"))
            for name, col in (("directors", "director"), ("certificates", "certificate"), ("stars", "star"), ("genres", "genre"))
        ],
    )


def _silver_stage(spark: SparkSession, folder: str, job: str):
    """A new silver stage, and the numbered records stored beside it."""
    stage = job_warehouse(spark, folder, job).stage("silver")
    return stage, materialize(number_records(_flat(spark, folder)))


_DIMENSIONS = {
    "directors": silver.directors_dimension,
    "certificates": silver.certificates_dimension,
    "stars": silver.stars_dimension,
    "genres": silver.genres_dimension,
}


def _write_dimensions(stage, numbered: DataFrame, names: tuple[str, ...]) -> list[DataFrame]:
    """Build and write the named dimensions of ``numbered`` at the same time."""
    written = stage.write_all({n: (lambda b=_DIMENSIONS[n]: b(numbered)) for n in names})
    return [written[n] for n in names]


def _publish(stage, checks_map):
    try:
        stage.publish(checks_map)
    except BaseException:
        stage.discard()
        raise


def fact_media(spark: SparkSession, folder: str) -> DataFrame:
    """The typed fact with certificate and director keys, written after its checks."""
    stage, numbered = _silver_stage(spark, folder, "fact_media")
    try:
        certs, dirs = _write_dimensions(stage, numbered, ("certificates", "directors"))
        fact = stage.write("ranked_media", silver.fact_table(numbered, certs, dirs))
    except BaseException:
        stage.discard()
        raise
    _publish(
        stage,
        {
            "ranked_media:primary_key": key_violations(fact, ["id"]),
            "ranked_media:type_range": checks.type_range_rows(fact),
            "ranked_media:foreign_key:certificate_id": foreign_key_violations(fact, "certificate_id", certs, "id"),
            "ranked_media:foreign_key:director_id": foreign_key_violations(fact, "director_id", dirs, "id"),
        },
    )
    return fact


def _bridges(spark: SparkSession, folder: str, job: str, which: tuple[str, ...]) -> dict[str, DataFrame]:
    stage, numbered = _silver_stage(spark, folder, job)
    ids = numbered.select("id")
    out: dict[str, DataFrame] = {}
    cks: dict[str, DataFrame] = {}
    try:
        if "media_genres" in which:
            genres = stage.write("genres", silver.genres_dimension(numbered))
            b = out["media_genres"] = stage.write("media_genres", silver.genre_bridge(numbered, genres))
            cks["media_genres:bridge_key"] = key_violations(b, ["media_id", "genre_id"])
            cks["media_genres:foreign_key:media_id"] = foreign_key_violations(b, "media_id", ids, "id")
            cks["media_genres:foreign_key:genre_id"] = foreign_key_violations(b, "genre_id", genres, "id")
        if "media_stars" in which:
            stars = stage.write("stars", silver.stars_dimension(numbered))
            b = out["media_stars"] = stage.write("media_stars", silver.star_bridge(numbered, stars))
            cks["media_stars:bridge_key"] = key_violations(b, ["media_id", "star_id"])
            cks["media_stars:foreign_key:media_id"] = foreign_key_violations(b, "media_id", ids, "id")
            cks["media_stars:foreign_key:star_id"] = foreign_key_violations(b, "star_id", stars, "id")
    except BaseException:
        stage.discard()
        raise
    _publish(stage, cks)
    return out


def bridge_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (fact id, genre id) pairs, written after key and reference checks."""
    return _bridges(spark, folder, "bridge_genres", ("media_genres",))["media_genres"]


def bridge_stars(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (fact id, star id) pairs, written after key and reference checks."""
    return _bridges(spark, folder, "bridge_stars", ("media_stars",))["media_stars"]


def silver_bridges(spark: SparkSession, folder: str) -> DataFrame:
    """Both bridges written and checked together, as tagged rows."""
    t = _bridges(spark, folder, "silver_bridges", ("media_genres", "media_stars"))
    return t["media_genres"].select(F.lit("media_genres").alias("bridge"), "media_id", F.col("genre_id").alias("member_id")).unionByName(
        t["media_stars"].select(F.lit("media_stars").alias("bridge"), "media_id", F.col("star_id").alias("member_id"))
    )


def _silver_from_records(spark: SparkSession, folder: str, job: str) -> dict[str, DataFrame]:
    """The seven silver tables built and written (unchecked, unpublished) for a gold query."""
    stage = job_warehouse(spark, folder, job).stage("silver")
    try:
        with work_scope(spark):
            return refresh.build_silver(stage, _flat(spark, folder), check=False)
    except BaseException:
        stage.discard()
        raise


def flat_mart_from_records(spark: SparkSession, folder: str) -> DataFrame:
    """The flat mart built from bronze records through the silver model."""
    s = _silver_from_records(spark, folder, "flat_mart_from_records")
    return gold.flat_mart(
        s["ranked_media"], s["media_genres"], s["media_stars"], s["genres"], s["stars"], s["directors"], s["certificates"]
    )


def director_metrics_from_records(spark: SparkSession, folder: str) -> DataFrame:
    """Director metrics from bronze records (titles without a director left out)."""
    stage, numbered = _silver_stage(spark, folder, "director_metrics_from_records")
    try:
        certs, dirs = _write_dimensions(stage, numbered, ("certificates", "directors"))
        fact = stage.write("ranked_media", silver.fact_table(numbered, certs, dirs))
    except BaseException:
        stage.discard()
        raise
    return gold.director_metrics(fact)


def genre_metrics_from_records(spark: SparkSession, folder: str) -> DataFrame:
    """Genre metrics from bronze records (titles without a genre left out)."""
    stage, numbered = _silver_stage(spark, folder, "genre_metrics_from_records")
    try:
        certs, dirs, genres = _write_dimensions(stage, numbered, ("certificates", "directors", "genres"))
        built = stage.write_all(
            {
                "ranked_media": lambda: silver.fact_table(numbered, certs, dirs),
                "media_genres": lambda: silver.genre_bridge(numbered, genres),
            }
        )
        fact, bridge = built["ranked_media"], built["media_genres"]
    except BaseException:
        stage.discard()
        raise
    return gold.genre_metrics(fact, bridge, genres)


# -- lookups against the published name tables --------------------------------


def director_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The id of the one director name equal to each record's director, else null."""
    flat = _flat(spark, folder).select("load_id", "pos", "Director")
    names = read_table(spark, folder, "director_names")
    out = unique_id_lookup(flat, names, "Director", "director", "id", "director_id")
    return out.select("load_id", "pos", F.col("director_id").cast("bigint"))


def certificate_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The id of the one certificate equal to each record's certificate, else null."""
    flat = _flat(spark, folder).select("load_id", "pos", "Certificate")
    names = read_table(spark, folder, "certificate_names")
    out = unique_id_lookup(flat, names, "Certificate", "certificate", "id", "certificate_id")
    return out.select("load_id", "pos", F.col("certificate_id").cast("bigint"))


def genre_lookup_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Genre items with no exactly equal entry in the genre table."""
    items = silver.genre_items(_flat(spark, folder))
    names = read_table(spark, folder, "genre_names").select(F.col("genre").alias("__g"))
    return lookup_join(items, names, ["genre"], ["__g"], "left_anti")


def star_lookup_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Star slots whose name has no exactly equal entry in the star table."""
    slots = silver.star_slots(_flat(spark, folder)).select("load_id", "pos", F.col("slot").cast("int"), "star")
    names = read_table(spark, folder, "star_names").select(F.col("star").alias("__s"))
    return lookup_join(slots, names, ["star"], ["__s"], "left_anti")


def bridge_parent_check(spark: SparkSession, folder: str) -> DataFrame:
    """Bridge pairs whose title is missing from the fact table, with their row counts."""
    m = _model(spark, folder)
    rows = (
        m["title_genres"].select(F.lit("title_genres").alias("bridge"), "media_id", F.col("genre_id").alias("member_id"))
        .unionByName(m["title_stars"].select(F.lit("title_stars").alias("bridge"), "media_id", F.col("star_id").alias("member_id")))
    )
    orphans = lookup_join(rows, m["title_facts"].select(F.col("id").alias("__id")), ["media_id"], ["__id"], "left_anti")
    return orphans.groupBy("bridge", "media_id", "member_id").agg(F.count(F.lit(1)).alias("bridge_rows"))


# -- checks of the published silver model ----------------------------------------


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Null or repeated ids in the fact and name tables."""
    return checks.primary_key_checks(_model(spark, folder), checks.CATALOGUE)


def check_bridge_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated or half-null pairs in both bridges."""
    return checks.bridge_key_checks(_model(spark, folder), checks.CATALOGUE)


def check_unique_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names held by more than one id in the four name tables."""
    return checks.unique_name_checks(_model(spark, folder), checks.CATALOGUE)


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Child values of the six references with no parent row."""
    return checks.foreign_key_checks(_model(spark, folder), checks.CATALOGUE)


def constraint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Violation count of each of the 18 declared constraints."""
    return checks.constraint_report(_model(spark, folder), checks.CATALOGUE)


def publish_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Write the silver model as a candidate, check it, publish all or nothing.

    Returns per table its violation count and whether the run was published.
    """
    m = _model(spark, folder)
    stage = job_warehouse(spark, folder, "publish_silver").stage("silver")
    try:
        written = {name: stage.write(name, df) for name, df in m.items()}
        report = checks.constraint_report(written, checks.CATALOGUE).groupBy("table_name").agg(F.sum("violations").alias("violations"))
        per_table = spark.createDataFrame([(n,) for n in m], "table_name string").join(report, "table_name", "left").select(
            "table_name", F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations")
        )
        rows = per_table.collect()
    except BaseException:
        stage.discard()
        raise
    published = all(r["violations"] == 0 for r in rows)
    if published:
        stage.publish()
    else:
        stage.discard()
    return spark.createDataFrame(
        [(r["table_name"], r["violations"], published) for r in rows], "table_name string, violations bigint, published boolean"
    )


def silver_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repair repeated names, repeated pairs and missing parents, then publish the seven tables together.

    Bridge rows set aside are published beside them as ``<table>_set_aside``.
    Returns per table how many rows came in, moved, missed a parent and were published.
    """
    names = checks.CATALOGUE
    with job_warehouse(spark, folder, "silver_repair").publishing() as stage, work_scope(spark):
        silver_stage = stage("silver")
        repaired = repair.repair(_model(spark, folder), names, store=materialize)
        written = silver_stage.write_all({n: lambda r=r: r.kept for n, r in repaired.items()})
        for name, r in repaired.items():
            if r.set_aside is not None:
                silver_stage.write(f"{name}_set_aside", r.set_aside)
        silver_stage.require(checks.publish_checks(written, names))
        given = reduce(lambda a, b: a.unionByName(b), [repair.input_counts(n, r) for n, r in repaired.items()]).collect()
    published = row_counts(written)
    return spark.createDataFrame(
        [(*r, published[r["table_name"]]) for r in given],
        "table_name string, input_rows bigint, moved_rows bigint, orphan_rows bigint, published_rows bigint",
    )


def silver_table_reset(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the silver layer by its seven empty typed tables; returns their columns and declared keys."""
    wh = job_warehouse(spark, folder, "silver_table_reset")
    new_name = {getattr(checks.CATALOGUE, part): getattr(checks.SILVER, part) for part in vars(checks.SILVER)}
    with wh.publishing() as stage:
        silver_stage = stage("silver")
        held = {new_name[n]: silver_stage.write(new_name[n], df) for n, df in _model(spark, folder).items()}
    removed = row_counts(held)
    empty = wh.reset_layer("silver", {n: table_schema("silver", n) for n in TABLE_SPECS["silver"]})
    left = row_counts(empty)
    unique = set(checks.SILVER.name_tables)
    parents = {(child, column): f"{parent}.id" for child, column, parent in checks.SILVER.references}
    bridges = {n for n, _ in checks.SILVER.bridges}
    rows = [
        (
            name,
            position,
            field.name,
            field.dataType.simpleString(),
            name in bridges or field.name == "id",
            (name, field.name) in unique,
            parents.get((name, field.name)),
            removed[name],
            left[name],
            None if name in bridges else 1,
        )
        for name, table in empty.items()
        for position, field in enumerate(table.schema, 1)
    ]
    return spark.createDataFrame(
        rows,
        "table_name string, position int, column_name string, data_type string, in_primary_key boolean, is_unique boolean, "
        "refers_to string, removed_rows bigint, row_count bigint, next_id int",
    )


# -- gold from the published silver model ----------------------------------------


def flat_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The flat mart over the published model, written to gold."""
    m = _model(spark, folder)
    def mart():
        return gold.flat_mart(
            m["title_facts"], m["title_genres"], m["title_stars"], m["genre_names"], m["star_names"], m["director_names"], m["certificate_names"]
        )

    written = _stage_and_publish(spark, folder, "flat_mart", "gold", {"media_flat_mart": mart}, lambda t: {})
    return written["media_flat_mart"]


def _mean(column: str):
    """The mean of an exact decimal column as a double; the sum stays exact. Null without values."""
    return F.when(F.count(column) > 0, F.sum(column).cast("double") / F.count(column))


def mart_decade_report(spark: SparkSession, folder: str) -> DataFrame:
    """Titles, mean rating and revenue per genre and release decade, read from the published mart."""
    flat_mart(spark, folder)
    mart = job_warehouse(spark, folder, "flat_mart").read("gold", "media_flat_mart")
    decade = (F.floor(F.col("released_year") / 10) * 10).cast("int")
    titles = mart.select("id", "genre", decade.alias("decade"), "viewer_rating", "gross_revenue_usd").distinct()
    return titles.groupBy("genre", "decade").agg(
        F.count(F.lit(1)).alias("titles"),
        _mean("viewer_rating").alias("mean_viewer_rating"),
        F.count("gross_revenue_usd").alias("titles_with_revenue"),
        F.sum("gross_revenue_usd").cast("bigint").alias("total_gross_revenue_usd"),
    )


def costar_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every two stars that share a title: on how many titles, and those titles' mean rating."""
    m = _model(spark, folder)
    facts = m["title_facts"].select(F.col("id").alias("media_id"), "viewer_rating")
    cast = m["title_stars"].select("media_id", "star_id").distinct()
    first = cast.join(facts, "media_id").withColumnRenamed("star_id", "star_id_1")
    pairs = (
        first.join(cast.withColumnRenamed("star_id", "star_id_2"), "media_id")
        .where(F.col("star_id_1") < F.col("star_id_2"))
        .groupBy("star_id_1", "star_id_2")
        .agg(
            F.count(F.lit(1)).alias("titles_together"),
            _mean("viewer_rating").alias("mean_viewer_rating"),
        )
    )
    for i in (1, 2):
        pairs = pairs.join(m["star_names"].select(F.col("id").alias(f"star_id_{i}"), F.col("star").alias(f"star_{i}")), f"star_id_{i}", "left")
    return pairs.select("star_id_1", "star_id_2", "star_1", "star_2", "titles_together", "mean_viewer_rating")


def star_distances(spark: SparkSession, folder: str, start: int | None = None) -> DataFrame:
    """Through how many shared titles each star is linked to ``start``, by default the star on the most titles."""
    m = _model(spark, folder)
    pairs = m["title_stars"].join(m["title_facts"].select(F.col("id").alias("media_id")), "media_id", "left_semi").distinct()
    if start is None:
        most = pairs.groupBy("star_id").count().orderBy(F.desc("count"), "star_id").first()
        start = most["star_id"] if most else None
    found = distances(pairs, "media_id", "star_id", start)
    names = m["star_names"].select(F.col("id").alias("star_id"), "star")
    return pairs.select("star_id").distinct().join(names, "star_id", "left").join(found, "star_id", "left")


def mart_median_gross(spark: SparkSession, folder: str) -> DataFrame:
    """The mart's fan-out-weighted median revenue, with the mart's row counts."""
    m = _model(spark, folder)
    return gold.mart_median_frame(m["title_facts"], m["title_genres"], m["title_stars"])


def per_title_median_gross(spark: SparkSession, folder: str) -> DataFrame:
    """Median revenue counting each title once."""
    return gold.per_title_median_frame(read_table(spark, folder, "title_facts"))


def mart_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Per title: genre rows, star rows and the mart rows they produce."""
    m = _model(spark, folder)
    return gold.mart_fanout(m["title_facts"], m["title_genres"], m["title_stars"])


def null_key_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Titles the grouped metrics leave out: no director, no genre row, or both."""
    m = _model(spark, folder)
    return gold.null_key_groups(m["title_facts"], m["title_genres"])


def gold_directors(spark: SparkSession, folder: str) -> DataFrame:
    """The director name table copied to gold with the same ids."""
    names = read_table(spark, folder, "director_names").select("id", "director")
    written = _stage_and_publish(spark, folder, "gold_directors", "gold", {"directors": lambda: names}, lambda t: {})
    return written["directors"]


def director_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per director: rounded means of revenue, rating and critic score, written with the directors."""
    m = _model(spark, folder)
    t = {"directors": lambda: m["director_names"].select("id", "director"), "director_metrics": lambda: gold.director_metrics(m["title_facts"])}

    def make_checks(w):
        return {
            "director_metrics:primary_key": key_violations(w["director_metrics"], ["director_id"]),
            "director_metrics:foreign_key:director_id": foreign_key_violations(w["director_metrics"], "director_id", w["directors"], "id"),
        }

    return _stage_and_publish(spark, folder, "director_metrics", "gold", t, make_checks)["director_metrics"]


def star_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per star of the title-star bridge: titles, mean revenue and critic score
    (halves to even) and the exact mean rating rounded once, halves up."""
    m = _model(spark, folder)
    return gold.member_metrics(m["title_facts"], m["title_stars"], "star_id", m["star_names"], "star")


def director_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Directors with their metrics and place: rounded mean rating, then mean revenue."""
    m = _model(spark, folder)
    return gold.director_leaderboard(m["title_facts"], m["director_names"])


def genre_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre: mean runtime, totals, exact medians and count, written to gold."""
    m = _model(spark, folder)
    t = {"genre_metrics": lambda: gold.genre_metrics(m["title_facts"], m["title_genres"], m["genre_names"])}

    def make_checks(w):
        return {"genre_metrics:primary_key": key_violations(w["genre_metrics"], ["genre_id"])}

    return _stage_and_publish(spark, folder, "genre_metrics", "gold", t, make_checks)["genre_metrics"]


def gold_director_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Gold directors and director metrics published together; none on a failed check."""
    m = _model(spark, folder)
    t = {"directors": lambda: m["director_names"].select("id", "director"), "director_metrics": lambda: gold.director_metrics(m["title_facts"])}

    def make_checks(w):
        return {
            "director_metrics:primary_key": key_violations(w["director_metrics"], ["director_id"]),
            "director_metrics:foreign_key:director_id": foreign_key_violations(w["director_metrics"], "director_id", w["directors"], "id"),
        }

    try:
        w = _stage_and_publish(spark, folder, "gold_director_tables", "gold", t, make_checks)
    except CheckFailed:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    return spark.createDataFrame([(n, w[n].count()) for n in ("directors", "director_metrics")], "table_name string, row_count bigint")


def gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the four gold tables from the published silver model."""
    g = refresh.gold_refresh(job_warehouse(spark, folder, "gold_refresh"), _model(spark, folder))
    rows = refresh.table_counts([("gold", g, refresh.GOLD_TABLES)])
    return refresh.counts_frame(spark, rows, with_layer=False)


# -- full refreshes -------------------------------------------------------------


def _refresh_warehouse(spark: SparkSession, folder: str, job: str) -> Warehouse:
    wh = job_warehouse(spark, folder, job)
    wh.seed_audit_log(read_table(spark, folder, "ingest_log"))
    return wh


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Every silver and gold table rebuilt from the bronze records and published after its checks."""
    wh = _refresh_warehouse(spark, folder, "full_refresh")
    return refresh.counts_frame(spark, refresh.full_refresh(wh, _records(spark, folder)))


def refresh_after_stop(spark: SparkSession, folder: str, stop_after: str = "ranked_media") -> DataFrame:
    """A full refresh stopped after one step, then run again to completion."""
    wh = _refresh_warehouse(spark, folder, "refresh_after_stop")
    records = _records(spark, folder)
    try:
        refresh.full_refresh(wh, records, stop_after=stop_after)
    except refresh.RefreshStopped:
        pass
    return refresh.counts_frame(spark, refresh.full_refresh(wh, records))


def concurrent_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Two full refreshes of one warehouse at once; returns what a reader then sees.

    Rows: ``layer, table_name, row_count`` of the newest published run, and
    ``published_runs``, the number of complete runs.
    """
    wh = new_warehouse(spark, "concurrent_refresh")
    wh.seed_audit_log(read_table(spark, folder, "ingest_log"))
    records = _records(spark, folder)
    with ThreadPoolExecutor(max_workers=2) as pool:
        runs = [pool.submit(refresh.full_refresh, wh, records, None, f"full refresh {i}") for i in (1, 2)]
        for r in runs:
            r.result()
    seen = wh.snapshot(("silver", "gold"))
    layers = (("silver", refresh.SILVER_TABLES), ("gold", refresh.GOLD_TABLES))
    tables = [(layer, {name: wh.read(layer, name, seen[layer]) for name in names}, names) for layer, names in layers]
    rows = [(*row, len(wh.published_runs(row[0]))) for row in refresh.table_counts(tables)]
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint, published_runs bigint")


def refresh_from_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Landings through every layer; no rows (and nothing published) when the run fails on its data."""
    landings = _landings(spark, folder)
    wh = _refresh_warehouse(spark, folder, "refresh_from_landings")
    try:
        rows = refresh.refresh_from_landings(wh, landings, loaded_at=latest_arrival(landings))
    except Exception as exc:
        if refresh.is_data_failure(exc):
            return spark.createDataFrame([], COUNTS_SCHEMA)
        raise
    return refresh.counts_frame(spark, rows)


def mart_from_landings(spark: SparkSession, folder: str) -> DataFrame:
    """The flat mart of all landed records that can be read, with revenue of any size; the others are set aside."""
    landings = _landings(spark, folder)
    wh = _refresh_warehouse(spark, folder, "mart_from_landings")
    return refresh.mart_from_landings(wh, landings, loaded_at=latest_arrival(landings))


# -- approximate -----------------------------------------------------------------


def approx_mart_median_gross(spark: SparkSession, folder: str) -> DataFrame:
    """The mart's weighted median revenue from a quantile sketch (rank error far below 1%)."""
    m = _model(spark, folder)
    return gold.approx_mart_median(m["title_facts"], m["title_genres"], m["title_stars"])


def approx_genre_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre: quantile-sketch medians of rating and critic score with exact counts."""
    m = _model(spark, folder)
    return gold.approx_genre_medians(m["title_facts"], m["title_genres"], m["genre_names"])


def approx_distinct_names(spark: SparkSession, folder: str) -> DataFrame:
    """Per load: row count and HyperLogLog counts of distinct titles, directors and stars."""
    flat = _flat(spark, folder)
    stars = F.array(*[F.col(c) for c in STAR_FIELDS])
    exploded = flat.select("load_id", "Series_Title", "Director", F.posexplode(stars).alias("__slot", "__star"))
    return exploded.groupBy("load_id").agg(
        F.count_if(F.col("__slot") == 0).alias("record_rows"),
        approx.approx_distinct("Series_Title").alias("approx_titles"),
        approx.approx_distinct("Director").alias("approx_directors"),
        approx.approx_distinct("__star").alias("approx_stars"),
    )


def approx_top_directors(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten directors on the most records, from a frequent-items sketch."""
    top = _flat(spark, folder).where(F.col("Director").isNotNull()).agg(approx.top_k_items("Director", k, 100_000).alias("__top"))
    return top.select(F.inline("__top")).select(F.col("item").alias("director"), F.col("count").cast("bigint").alias("approx_records"))



# -- streaming -------------------------------------------------------------------


def _stream_dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    base = f"{shared_root(spark)}/reelhouse/{job}/{new_run_id()}"
    return f"{base}/out", f"{base}/checkpoint"


def _landing_stream(spark: SparkSession, folder: str) -> DataFrame:
    return read_landing_stream(spark, stream_path(folder, "payload_landings"))


def stream_ingest_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze load run as a stream; returns the raw rows its sink holds at the end."""
    out, ck = _stream_dirs(spark, "stream_ingest_payloads")
    run_to_end(start_ingest(_landing_stream(spark, folder), out, ck))
    return spark.read.parquet(f"{out}/records")


def stream_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Audit rows appended as landings stream in, one per good landing."""
    out, ck = _stream_dirs(spark, "stream_audit_log")
    run_to_end(start_audit(_landing_stream(spark, folder), out, ck))
    return spark.read.parquet(out)


def stream_daily_landing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Landings, good landings and records per source and day, kept up to date by a stream."""
    out, ck = _stream_dirs(spark, "stream_daily_landing_counts")
    run_to_end(start_daily_counts(_landing_stream(spark, folder), out, ck))
    return read_daily_counts(spark, out)


def live_genre_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Genre metrics kept current while loads stream in, each film counted once by its newest listing."""
    out, ck = _stream_dirs(spark, "live_genre_metrics")
    records = read_record_stream(spark, stream_path(folder, "media_records"))
    run_to_end(start_genre_metrics(records, read_table(spark, folder, "record_films"), out, ck))
    return read_genre_metrics(spark, out)
