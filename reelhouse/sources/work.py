"""Intermediate tables in the shared folder.

A job that uses computed rows more than once writes them to the folder every
executor can reach and reads them back. That cuts the lineage, so a lost
executor costs a re-read, and every use sees the same rows.
"""

from __future__ import annotations

import contextlib
import contextvars

from pyspark.sql import DataFrame

from reelhouse.session import shared_root
from reelhouse.sources.warehouse import CODEC, FileSystem, new_run_id

_WORK_SCOPE: contextvars.ContextVar[list[str] | None] = contextvars.ContextVar("reelhouse_work_scope", default=None)


@contextlib.contextmanager
def work_scope(spark):
    """Collect the work tables ``materialize`` writes inside the block and
    remove them when it ends.

    For jobs whose results are all written elsewhere by the end of the block;
    a DataFrame still reading a work table must not outlive the block. Only
    folders created inside this block are removed.
    """
    created: list[str] = []
    token = _WORK_SCOPE.set(created)
    try:
        yield created
    finally:
        _WORK_SCOPE.reset(token)
        fs = FileSystem(spark)
        for path in created:
            fs.delete(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it to the shared folder and read it back.

    This cuts the lineage like a reliable checkpoint, in one job and as
    columnar Parquet: every later use, and any recomputation after a lost
    executor, reads the same rows in the same partitions. The folder is the
    session's shared checkpoint folder (``spark.checkpoint.dir`` on a
    cluster), under ``reelhouse/_work``.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/reelhouse/_work/{new_run_id()}"
    df.write.parquet(path, compression=CODEC)
    scope = _WORK_SCOPE.get()
    if scope is not None:
        scope.append(path)
    return spark.read.parquet(path)
