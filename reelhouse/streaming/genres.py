"""Genre metrics kept current while snapshot loads arrive.

A film counts once, by its newest listing, however many loads list it. The
stream's state holds that listing per film, with its fields as they were
landed: a newer listing replaces it whole and an older one that arrives late
changes nothing, so any order of arrival ends in the same metrics. The state
and the stream's progress lie in the checkpoint and grow with the number of
films, not of loads. Each micro-batch derives the metrics of all genres from
the state and writes them as a complete snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelhouse.functions import parsing as P
from reelhouse.operators.reshape import distinct_items
from reelhouse.plans.films import PLACE
from reelhouse.plans.gold import genre_measures
from reelhouse.schemas import BRONZE_SCHEMA
from reelhouse.streaming.landings import read_snapshot, start_snapshots

FIELDS = ("Genre", "Runtime", "Gross", "Viewer_Rating", "Meta_score", "No_of_Votes")
METRICS = (
    "genre string, mean_runtime_minutes int, total_gross_revenue_usd bigint, median_viewer_rating decimal(2,1), "
    "median_meta_score int, total_votes bigint, genre_count_in_dataset int"
)


def read_record_stream(spark: SparkSession, source: str, file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bronze records under folder ``source`` as a stream of Parquet files."""
    reader = spark.readStream.schema(BRONZE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def current_listings(records: DataFrame, films: DataFrame) -> DataFrame:
    """``film_id`` and the landed ``FIELDS`` of its newest listing: largest load, then smallest place."""
    keys = films.where(F.col("film_id").isNotNull()).select("film_id", *PLACE)
    listed = records.select(*PLACE, *[F.col(f"result.{f}").alias(f) for f in FIELDS]).join(keys, PLACE)
    newest = F.max_by(F.struct(*FIELDS), F.struct("load_id", -F.col("pos")))
    return listed.groupBy("film_id").agg(newest.alias("listing"))


def metrics_of_listings(listings: DataFrame) -> DataFrame:
    """The genre measures over films, each counted in full and once in every genre of its listing.

    Runtime or revenue that cannot be parsed fails the job, as in every load.
    """
    parsed = listings.select("listing.*").select(
        F.explode(distinct_items(P.split_list("Genre"))).alias("genre"),
        P.parse_leading_int("Runtime", "runtime").alias("runtime_minutes"),
        P.parse_grouped_int("Gross", "revenue").alias("gross_revenue_usd"),
        P.coerce_decimal("Viewer_Rating", 2, 1, "rating").alias("viewer_rating"),
        P.coerce_int("Meta_score").alias("meta_score"),
        P.coerce_int("No_of_Votes").alias("no_of_votes"),
    )
    return parsed.groupBy("genre").agg(*genre_measures())


def start_genre_metrics(records: DataFrame, films: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain the metrics of a stream of records; ``films`` tells which film each record lists."""
    return start_snapshots(current_listings(records, films), out, checkpoint, available_now, metrics_of_listings)


def read_genre_metrics(spark: SparkSession, out: str) -> DataFrame:
    """The newest complete snapshot of the genre metrics."""
    return read_snapshot(spark, out, METRICS)
