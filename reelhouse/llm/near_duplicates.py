"""Near-duplicate groups by MinHash, banding and exact verification.

1. Every text becomes its set of word shingles, and the set its minima under
   many universal hash functions. Texts with equal sets form a class and go on
   as one. Bands of minima are hashed; two sets that share a band are
   candidates. With 32 bands of 6 minima, a pair of similarity 0.85 is missed
   with a chance of 3 in 10 million, one of 0.8 with 5 in a million.
2. The candidates' connected components are families: no link leaves one.
3. Inside a family each set is compared with those not linked yet: first by its
   minima, then exactly. A family of more than ``BLOCK`` sets is cut into
   blocks, and every two blocks meet in a task of their own, so memory stays
   bounded and a large group is spread out. Tasks return links to the smallest
   member, not pairs.
4. The links' connected components are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.arrow import map_batches
from reelhouse.llm.components import components
from reelhouse.llm.shingles import mixed, shingle_set
from reelhouse.session import shuffle_partitions
from reelhouse.sources.work import materialize

BANDS, ROWS = 32, 6
# Sets compared in one task: two blocks of this size.
BLOCK = 1_000
# Agreeing minima, as a share, from which an exact comparison follows; 5 standard deviations below the threshold.
MARGIN = 5.0

_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each universal hash function."""
    least = np.full(BANDS * ROWS, np.iinfo(np.uint32).max, dtype=np.uint32)
    for start in range(0, len(shingles), 2_000):
        part = shingles[start : start + 2_000, None] * _FACTORS + _SHIFTS
        least = np.minimum(least, (part >> np.uint64(32)).astype(np.uint32).min(axis=0))
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, different for different bands."""
    rows = least.reshape(BANDS, ROWS).astype(np.uint64)
    keys = mixed(np.arange(BANDS, dtype=np.uint64) + np.uint64(1))
    for i in range(ROWS):
        keys = mixed(keys ^ rows[:, i])
    return keys.view(np.int64)


def link(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The group of each set, as its first member's position, over links of ``percent`` similarity or more."""
    n = len(sets)
    group = np.arange(n)
    sizes = np.array([len(s) for s in sets])
    vocabulary, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    marks = np.array([minima(s) for s in sets]) if n > 2 else None
    share = percent / 100
    least_equal = (share - MARGIN * np.sqrt(share * (1 - share) / (BANDS * ROWS))) * BANDS * ROWS
    has = np.zeros(len(vocabulary), dtype=bool)
    waiting = np.arange(n)
    while len(waiting):
        first, waiting = waiting[0], waiting[1:]
        queue = [first]
        while queue and len(waiting):
            at = queue.pop()
            near = waiting if marks is None else waiting[(marks[waiting] == marks[at]).sum(axis=1) >= least_equal]
            if not len(near):
                continue
            own = flat[starts[at] : starts[at] + sizes[at]]
            has[own] = True
            common = np.array([np.count_nonzero(has[flat[starts[i] : starts[i] + sizes[i]]]) for i in near])
            has[own] = False
            linked = near[100 * common >= percent * (sizes[at] + sizes[near] - common)]
            group[linked] = first
            queue.extend(linked.tolist())
            waiting = np.setdiff1d(waiting, linked, assume_unique=True)
    return group


def _links(rows: DataFrame, size: int, percent: int) -> DataFrame:
    """``a``, ``b``: each member of a task's group and the group's smallest member.

    ``rows`` has ``task`` (equal for sets to compare), ``node`` and ``text``,
    with the rows of a task next to each other.
    """

    def found(nodes: list, texts: list) -> tuple[list, list]:
        order = np.argsort(np.array(nodes), kind="stable")
        group = link([shingle_set(texts[i], size) for i in order], percent)
        pairs = [(nodes[order[i]], nodes[order[g]]) for i, g in enumerate(group) if i != g]
        return [p[0] for p in pairs], [p[1] for p in pairs]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, nodes, texts = None, [], []
        out_a, out_b = [], []

        def close():
            if len(nodes) > 1:
                a, b = found(nodes, texts)
                out_a.extend(a)
                out_b.extend(b)

        for batch in batches:
            for key, node, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if key != task:
                    close()
                    task, nodes, texts = key, [], []
                nodes.append(node)
                texts.append(text)
            yield pa.RecordBatch.from_arrays([pa.array(out_a, pa.int64()), pa.array(out_b, pa.int64())], names=["a", "b"])
            out_a, out_b = [], []
        close()
        yield pa.RecordBatch.from_arrays([pa.array(out_a, pa.int64()), pa.array(out_b, pa.int64())], names=["a", "b"])

    return rows.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row.

    Sets of ``size``-word shingles (A to Z in lower case; fewer words count as
    one shingle) are linked from ``percent`` similarity. ``component_id`` is
    the smallest id that links reach and ``kept`` marks its row. A null, empty
    or wordless text is linked with nothing. Rows with a null id are linked
    with nothing, have a null component and are kept. Rows that repeat an id
    share its component. An empty table gives an empty result; other columns
    are not read.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def describe(batch):
        sets = [shingle_set(t, size) for t in batch.column(1).to_pylist()]
        digests = [
            None if not len(s) else (int(np.bitwise_xor.reduce(mixed(s))) - 2**63, int(s.sum(dtype=np.uint64)) - 2**63)
            for s in sets
        ]
        keys = [band_keys(minima(s)) if len(s) else None for s in sets]
        parts = [[d and d[i] for d in digests] for i in (0, 1)]
        return [batch.column(0), [len(s) for s in sets], *parts, keys]

    schema = "doc_id long, n_shingles long, xor long, total long, bands array<long>"
    described = materialize(map_batches(texts, describe, schema, rows=200))
    same = ["n_shingles", "xor", "total"]
    classes = materialize(
        described.where("n_shingles > 0 and doc_id is not null")
        .groupBy(*same)
        .agg(F.min("doc_id").alias("node"), F.any_value("bands").alias("bands"))
    )

    banded = classes.select("node", F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min("node").alias("leader"), F.max("node").alias("last")).where("leader < last")
    family = components(banded.join(leaders, "band").where("node > leader").select("node", "leader").distinct())

    members = family.unionByName(family.select(F.col("root").alias("node"), "root").distinct())
    blocks = family.groupBy("root").agg(F.ceil((F.count(F.lit(1)) + 1) / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    placed = (
        members.join(blocks, "root")
        .select("node", "root", "blocks", own.alias("own"), other.alias("other"))
        .where("blocks = 1 or own <> other")
        .select("node", F.xxhash64("root", F.least("own", "other"), F.greatest("own", "other")).alias("task"))
    )
    tasks = (
        texts.dropDuplicates(["doc_id"])
        .join(placed, F.col("doc_id") == F.col("node"))
        .select("task", "node", "text")
        .repartition(shuffle_partitions(docs.sparkSession), "task")
        .sortWithinPartitions("task")
    )
    groups = components(_links(tasks, size, percent)).withColumnRenamed("root", "group")

    of_class = classes.select(*same, "node").join(groups, "node", "left").select(*same, F.coalesce("group", "node").alias("component"))
    return (
        described.drop("bands")
        .join(of_class, same, "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with one document of each near-duplicate group, its lowest id.

    Of rows that repeat an id one stays; rows without an id all stay.
    """
    kept = near_duplicates(docs, size, percent).where("kept and doc_id is not null").select("doc_id").distinct()
    chosen = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return chosen.unionByName(docs.where("doc_id is null"))
