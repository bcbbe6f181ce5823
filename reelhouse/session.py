"""Session settings and the shared output folder.

Jobs that write tables put them under the folder the cluster names in
``spark.checkpoint.dir``, which must be visible to every executor (HDFS,
object storage or a shared mount). A local session without that setting gets
a fresh temporary folder; a cluster session without it is an error, since a
machine-local folder would not survive the loss of the machine.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI casts so that strict parsers and narrow
# types fail loudly, UTC session time, and adaptive execution so that
# shuffles are coalesced, skewed join partitions are split and small join
# sides measured at run time are broadcast.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "reelhouse", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    The web UI is off unless ``conf`` turns it on (``spark.ui.enabled``).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {"spark.ui.enabled": "false", **RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and streaming checkpoints.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local session without one gets a new temporary folder, which is
    then also set as its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="reelhouse-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to size range partitioning."""
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return 200
