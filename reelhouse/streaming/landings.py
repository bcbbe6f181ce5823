"""Structured Streaming over landed feed responses.

Landings are read as a file stream with a declared schema. The parsing is
the batch load's own (``reelhouse.sources.landings``): it is stateless, so
each micro-batch is parsed as it arrives, whatever its order.

* Raw records and audit rows go to file sinks in append mode. The sink's
  commit log and the checkpoint's offsets make each landing file count
  exactly once across stops and restarts.
* Daily counts are a stateful aggregation without a watermark, so a landing
  that arrives late still counts. The state holds one row per source and day.
  Each micro-batch writes the complete result as a numbered snapshot; a
  replayed batch rewrites its own snapshot, and readers take the newest
  snapshot that has its completion marker. Older snapshots written by the
  same query run are removed, keeping the newest two.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelhouse.schemas import LANDING_SCHEMA
from reelhouse.sources import landings as L
from reelhouse.sources.warehouse import FileSystem

MARKER = "_PUBLISHED"
SNAPSHOTS = "snapshots"


def read_landing_stream(
    spark: SparkSession,
    source: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Landings under folder ``source`` as a stream (Parquet files, landing schema)."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _file_sink(df: DataFrame, out: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start(out)


def start_ingest(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> list[StreamingQuery]:
    """Raw records of good landings to ``out/records``; the rest to ``out/quarantine``."""
    records = L.records_from_landings(stream)
    quarantined = L.quarantine(stream)
    return [
        _file_sink(records, f"{out}/records", f"{checkpoint}/records", available_now),
        _file_sink(quarantined, f"{out}/quarantine", f"{checkpoint}/quarantine", available_now),
    ]


def start_audit(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """One audit row per good landing: ``landing_id, source, received_at, row_count``."""
    return _file_sink(L.landing_record_counts(stream), out, checkpoint, available_now)


def daily_counts(stream: DataFrame) -> DataFrame:
    """Per source and UTC day of arrival: all landings, good landings, records."""
    judged = L.with_verdict(stream)
    good = F.col("reason").isNull()
    size = F.when(good, F.size("__elements")).otherwise(F.lit(0))
    per_landing = judged.select(
        "source",
        F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86_400).cast("int")).alias("day"),
        good.cast("int").alias("__good"),
        size.cast("bigint").alias("__records"),
    )
    return per_landing.groupBy("source", "day").agg(
        F.count(F.lit(1)).alias("landings"),
        F.sum("__good").cast("bigint").alias("good_landings"),
        F.sum("__records").cast("bigint").alias("records"),
    )


def start_snapshots(
    table: DataFrame, out: str, checkpoint: str, available_now: bool = True, derive: Callable[[DataFrame], DataFrame] | None = None
) -> StreamingQuery:
    """Maintain a streaming aggregation as numbered snapshots, one complete one per micro-batch.

    With ``derive``, the snapshots hold what it makes of the aggregation's rows.
    """
    fs = FileSystem(table.sparkSession)
    made: list[str] = []

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        path = f"{out}/{SNAPSHOTS}/{batch_id:020d}"
        (derive(batch) if derive else batch).write.mode("overwrite").parquet(path)
        if not fs.exists(f"{path}/{MARKER}"):
            fs.touch(f"{path}/{MARKER}")
        if path not in made:
            made.append(path)
        # Keep the two newest snapshots this query wrote; a reader may still
        # be reading the previous one.
        while len(made) > 2:
            fs.delete(made.pop(0))

    writer = table.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write_snapshot)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def read_snapshot(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """The newest complete snapshot under ``out``; an empty table of ``schema`` before the first."""
    fs = FileSystem(spark)
    snaps = sorted(fs.list_dirs(f"{out}/{SNAPSHOTS}"))
    done = [s for s in snaps if fs.exists(f"{out}/{SNAPSHOTS}/{s}/{MARKER}")]
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{out}/{SNAPSHOTS}/{done[-1]}")


def start_daily_counts(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain the daily counts; each micro-batch writes a complete snapshot."""
    return start_snapshots(daily_counts(stream), out, checkpoint, available_now)


def read_daily_counts(spark: SparkSession, out: str) -> DataFrame:
    """The newest complete snapshot of the daily counts."""
    return read_snapshot(spark, out, "source string, day date, landings bigint, good_landings bigint, records bigint")


def run_to_end(queries: list[StreamingQuery] | StreamingQuery) -> None:
    """Wait for available-now queries to finish, raising any query's failure."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
