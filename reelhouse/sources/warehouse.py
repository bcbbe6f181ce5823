"""A layered table store with all-or-nothing publishing of each run.

Layout under a root folder (any Hadoop file system: HDFS, object storage,
a shared mount)::

    <root>/<layer>/_runs/<run id>/<table>/       Parquet files of one table
    <root>/_published/<run id>                    marker, written last
    <root>/bronze/ingestion_metadata/             append-only audit log

A run writes the tables of one or more layers into new folders that readers
ignore. Constraint checks run on the written tables; only when none returns a
row is the run's one marker written, which makes the tables of all its layers
visible in one step. Readers take the newest run with a marker, so a failed or
stopped run leaves the last good output readable, and two refreshes running at
once each publish a complete run. A reader of several tables takes a
``snapshot`` first, which fixes the runs it reads. Run ids start with a
nanosecond clock reading, so their text order is their time order.

Writing each layer and reading it back also cuts the lineage: later layers
start from stored tables, and a lost executor costs a re-read, not a
re-run of earlier layers.
"""

from __future__ import annotations

import contextlib
import threading
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelhouse.schemas import AUDIT_SCHEMA

PUBLISHED = "_published"

# Texts take about half the space of Spark's default codec.
CODEC = "zstd"

# Run folders that this process made and has not removed, as (root, layer, run),
# and the runs among them that are still being written or read unpublished.
_MADE: set[tuple[str, str, str]] = set()
_OPEN: set[str] = set()

# One lock per audit log location: appends from threads of one application
# claim ids one at a time. Separate applications rely on the file system's
# create-if-absent being atomic (as on HDFS).
_AUDIT_LOCKS: dict[str, threading.Lock] = {}
_AUDIT_LOCKS_GUARD = threading.Lock()


def _audit_lock(location: str) -> threading.Lock:
    with _AUDIT_LOCKS_GUARD:
        return _AUDIT_LOCKS.setdefault(location, threading.Lock())
RUNS = "_runs"
AUDIT_TABLE = "ingestion_metadata"


class CheckFailed(RuntimeError):
    """A stage was not published because a constraint check returned rows."""

    def __init__(self, failures: Mapping[str, int]):
        self.failures = dict(failures)
        detail = ", ".join(f"{k}: {v}" for k, v in sorted(self.failures.items()))
        super().__init__(f"constraint checks failed ({detail})")


class FileSystem:
    """Hadoop file system calls through the session's JVM gateway."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self._conf)

    def exists(self, p: str) -> bool:
        return bool(self._fs(p).exists(self._path(p)))

    def list_dirs(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs(p).listStatus(self._path(p)) if s.isDirectory()]

    def list_names(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [st.getPath().getName() for st in self._fs(p).listStatus(self._path(p))]

    def mkdirs(self, p: str) -> None:
        self._fs(p).mkdirs(self._path(p))

    def touch(self, p: str) -> None:
        self._fs(p).create(self._path(p), False).close()

    def delete(self, p: str) -> None:
        self._fs(p).delete(self._path(p), True)


def new_run_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def row_counts(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Row count of each table, all in one job."""
    if not tables:
        return {}
    counted = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("t"), "n") for name, df in tables.items()]
    return {r["t"]: r["n"] for r in reduce(lambda a, b: a.unionByName(b), counted).collect()}


class Warehouse:
    """Bronze, silver and gold tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark)

    # -- reading -----------------------------------------------------------
    def _runs_dir(self, layer: str) -> str:
        return f"{self.root}/{layer}/{RUNS}"

    def marker(self, run: str) -> str:
        return f"{self.root}/{PUBLISHED}/{run}"

    def published_runs(self, layer: str) -> list[str]:
        published = set(self.fs.list_names(f"{self.root}/{PUBLISHED}"))
        return sorted(published.intersection(self.fs.list_dirs(self._runs_dir(layer))))

    def latest_run(self, layer: str) -> str | None:
        runs = self.published_runs(layer)
        return runs[-1] if runs else None

    def table_location(self, layer: str, table: str, run: str | None = None) -> str:
        run = run or self.latest_run(layer)
        if run is None:
            raise FileNotFoundError(f"no published {layer} run under {self.root}")
        return f"{self._runs_dir(layer)}/{run}/{table}"

    def read(self, layer: str, table: str, run: str | None = None) -> DataFrame:
        """The table as of the newest published run of ``layer``."""
        return self.spark.read.parquet(self.table_location(layer, table, run))

    def snapshot(self, layers: tuple[str, ...] = ("bronze", "silver", "gold")) -> dict[str, str]:
        """The run to read each layer from, all as of one moment; layers never published are left out.

        The markers are listed once, so a refresh that publishes meanwhile
        shows in every layer or in none.
        """
        published = set(self.fs.list_names(f"{self.root}/{PUBLISHED}"))
        runs = {layer: published.intersection(self.fs.list_dirs(self._runs_dir(layer))) for layer in layers}
        return {layer: max(found) for layer, found in runs.items() if found}

    # -- writing -----------------------------------------------------------
    def stage(self, layer: str) -> Stage:
        return Stage(self, layer, new_run_id())

    @contextlib.contextmanager
    def publishing(self) -> Iterator[Callable[[str], Stage]]:
        """Open stages of several layers that become visible together when the block ends.

        Yields a function from a layer to its stage. An exception inside the
        block removes what the stages wrote and publishes nothing.
        """
        run, stages = new_run_id(), []

        def open_stage(layer: str) -> Stage:
            stages.append(Stage(self, layer, run))
            return stages[-1]

        try:
            yield open_stage
            self.fs.touch(self.marker(run))
            _OPEN.discard(run)
        except BaseException:
            for stage in stages:
                stage.discard()
            raise

    def create_layers(self, layers: tuple[str, ...] = ("bronze", "silver", "gold")) -> None:
        """Create the layer folders if they are absent."""
        for layer in layers:
            self.fs.mkdirs(self._runs_dir(layer))

    def reset_layer(self, layer: str, schemas: Mapping[str, StructType]) -> dict[str, DataFrame]:
        """Publish a run of ``layer`` holding each table empty with its declared schema.

        Readers then see empty typed tables, and ids of the next build start
        at 1 again. Earlier runs stay on disk untouched.
        """
        stage = self.stage(layer)
        out = {name: stage.write(name, self.spark.createDataFrame([], schema)) for name, schema in schemas.items()}
        stage.publish()
        return out

    # -- cleaning up -------------------------------------------------------
    def clean_up(self, keep: int = 2) -> list[tuple[str, str]]:
        """Remove the runs of each layer that are older than its ``keep`` newest published ones.

        Only runs that this process made are removed, published or not; a run still
        being written, or left open for a result that reads it, stays. Readers find
        the newest run throughout, and a reader that took a ``snapshot`` can go on
        until ``keep`` newer runs are published. Returns what was removed, as
        ``(layer, run)``; a second call removes nothing.
        """
        if keep < 1:
            raise ValueError("keep at least the newest run")
        made = {(layer, run) for root, layer, run in _MADE if root == self.root and run not in _OPEN}
        kept = {(layer, run) for layer in {layer for layer, _ in made} for run in self.published_runs(layer)[-keep:]}
        removed = sorted(made - kept)
        left = {run for _, run in kept}
        for layer, run in removed:
            if run not in left:
                # First the marker, so that no reader takes a run that is half gone.
                self.fs.delete(self.marker(run))
            self.fs.delete(f"{self._runs_dir(layer)}/{run}")
            _MADE.discard((self.root, layer, run))
        return removed

    # -- audit log ---------------------------------------------------------
    @property
    def audit_location(self) -> str:
        return f"{self.root}/bronze/{AUDIT_TABLE}"

    def audit_log(self) -> DataFrame:
        """Every audit row appended so far."""
        if not self.fs.exists(self.audit_location):
            return self.spark.createDataFrame([], AUDIT_SCHEMA)
        return (
            self.spark.read.schema(AUDIT_SCHEMA)
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet")
            .parquet(self.audit_location)
        )

    def seed_audit_log(self, log: DataFrame) -> None:
        """Add the rows of ``log`` that the audit log does not hold yet, unchanged.

        The largest load id among them is also recorded as a claim, so that later
        appends find the next id from the claims alone.
        """
        with _audit_lock(self.audit_location):
            seed = f"{self.audit_location}/seed-{new_run_id()}"
            _conform_audit(log).exceptAll(self.audit_log()).write.parquet(seed)
            top = self.spark.read.parquet(seed).agg(F.max("load_id")).first()[0]
            claim = f"{self.audit_location}/_claims/{top or 0:020d}"
            if top is not None and not self.fs.exists(claim):
                self.fs.touch(claim)

    def _claim_load_id(self) -> int:
        """Reserve the next load id by creating its claim file, which fails if it exists.

        Two writers appending at once therefore never share an id (on file
        systems where create-if-absent is atomic, such as HDFS).
        """
        claimed = [int(n) for n in self.fs.list_names(f"{self.audit_location}/_claims") if n.isdigit()]
        load_id = max(claimed, default=0) + 1
        while True:
            claim = f"{self.audit_location}/_claims/{load_id:020d}"
            try:
                self.fs.touch(claim)
                return load_id
            except Exception:
                load_id += 1

    def append_audit(self, source: str, row_count: int, loaded_at=None) -> DataFrame:
        """Append one row continuing the load ids; returns the new row.

        Each append writes its own folder, so existing rows are never
        rewritten and concurrent appends do not share files.
        """
        with _audit_lock(self.audit_location):
            load_id = self._claim_load_id()
            stamp = F.lit(loaded_at).cast("timestamp") if loaded_at is not None else F.current_timestamp()
            row = self.spark.range(1).select(
                F.lit(load_id).cast("bigint").alias("load_id"),
                F.lit(source).cast("string").alias("source"),
                stamp.alias("loaded_at"),
                F.lit(row_count).cast("int").alias("row_count"),
            )
            row.coalesce(1).write.parquet(f"{self.audit_location}/load-{load_id:020d}")
        return row


def _conform_audit(log: DataFrame) -> DataFrame:
    return log.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in AUDIT_SCHEMA.fields])


class Stage:
    """Tables of one layer written together and published in one step."""

    def __init__(self, warehouse: Warehouse, layer: str, run: str):
        self.warehouse = warehouse
        self.layer = layer
        self.run = run
        self.location = f"{warehouse._runs_dir(layer)}/{run}"
        _MADE.add((warehouse.root, layer, run))
        _OPEN.add(run)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as table ``name`` of this stage and return it read back."""
        path = f"{self.location}/{name}"
        df.write.mode("overwrite").parquet(path, compression=CODEC)
        return self.warehouse.spark.read.parquet(path)

    def write_all(self, builders: Mapping[str, Callable[[], DataFrame]], threads: int = 4) -> dict[str, DataFrame]:
        """Build and write independent tables at the same time; returns them read back.

        Each table is its own Spark job, so small stages of different tables
        overlap instead of leaving executors idle between jobs.
        """
        import contextvars
        from concurrent.futures import ThreadPoolExecutor

        with ThreadPoolExecutor(max_workers=max(1, min(threads, len(builders)))) as pool:
            futures = {
                name: pool.submit(contextvars.copy_context().run, lambda n=name, b=build: self.write(n, b()))
                for name, build in builders.items()
            }
            return {name: f.result() for name, f in futures.items()}

    def check(self, checks: Mapping[str, DataFrame | Callable[[], DataFrame]]) -> dict[str, int]:
        """Count each check's violation rows in one job; returns the non-zero counts."""
        if not checks:
            return {}
        counted = [
            (check() if callable(check) else check).agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("check"), "n")
            for name, check in checks.items()
        ]
        rows = reduce(lambda a, b: a.unionByName(b), counted).collect()
        return {r["check"]: r["n"] for r in rows if r["n"]}

    def require(self, checks: Mapping[str, DataFrame | Callable[[], DataFrame]]) -> None:
        """Raise ``CheckFailed`` unless every check is empty."""
        failures = self.check(checks)
        if failures:
            raise CheckFailed(failures)

    def publish(self, checks: Mapping[str, DataFrame | Callable[[], DataFrame]] | None = None) -> None:
        """Publish this stage alone if every check is empty; otherwise remove its files and raise."""
        try:
            self.require(checks or {})
        except CheckFailed:
            self.discard()
            raise
        self.warehouse.fs.touch(self.warehouse.marker(self.run))
        _OPEN.discard(self.run)

    def discard(self) -> None:
        """Remove this run's unpublished files (only ever files this stage wrote)."""
        fs = self.warehouse.fs
        if not fs.exists(self.warehouse.marker(self.run)) and fs.exists(self.location):
            fs.delete(self.location)
            _MADE.discard((self.warehouse.root, self.layer, self.run))
        _OPEN.discard(self.run)
