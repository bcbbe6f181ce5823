"""Packing tokenised documents into fixed windows by Karmarkar-Karp differencing.

A document's tokens (with an end token) are cut into full windows, which need
no partner, and a rest, which is cut into nearly equal pieces of at most a
quarter of a window. The pieces of a task are packed in groups of bounded
size: multiway differencing starts with one partial partition per piece and
keeps merging the two with the largest imbalance, the fullest windows of one
meeting the emptiest of the other, so the windows come out nearly equal. If
one exceeds the capacity, the group is packed again with more windows.

Every group is packed where its documents are read: no shuffle, and memory
holds the piece lengths of one group only.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.arrow import steps
from reelhouse.llm.tokens import Encoder

WINDOW = 2048
END_TOKEN = 1
# Windows that one group of pieces fills, at most.
GROUP_WINDOWS = 512
# Sequences of a task are numbered from its partition id times this.
SEQUENCES_PER_TASK = 1 << 33

PIECE_SCHEMA = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def difference(lengths: np.ndarray, ways: int) -> np.ndarray:
    """The window (0 to ``ways`` - 1) of each piece, by multiway differencing.

    A partial partition is a vector of window sums, lowest first, with the
    pieces of each window as a tree of merges: node i of the tree has the two
    partitions it merged and how the second's windows were laid on the first's.
    """
    n = len(lengths)
    if n <= 1 or ways <= 1:
        return np.zeros(n, dtype=np.int64)
    order = np.argsort(-lengths, kind="stable")
    heap, sums, merges = [], {}, []
    # The first partitions hold one piece in each of the windows.
    for first in range(0, n, ways):
        members = order[first : first + ways][::-1]
        vector = np.zeros(ways, dtype=np.int64)
        vector[ways - len(members) :] = lengths[members]
        node = len(merges)
        merges.append(members)
        sums[node] = vector
        heap.append((vector[0] - vector[-1], node))
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        merged = sums.pop(a) + sums.pop(b)[::-1]
        by_sum = np.argsort(merged, kind="stable")
        vector = merged[by_sum]
        node = len(merges)
        merges.append((a, b, by_sum))
        sums[node] = vector
        heapq.heappush(heap, (vector[0] - vector[-1], node))
    window = np.zeros(n, dtype=np.int64)
    pending = [(heap[0][1], np.arange(ways))]
    while pending:
        node, target = pending.pop()  # target: the final window of each window of this partition
        made = merges[node]
        if isinstance(made, tuple):
            a, b, by_sum = made
            at = np.empty(ways, dtype=np.int64)
            at[by_sum] = target
            pending += [(a, at), (b, at[::-1])]
        else:
            window[made] = target[ways - len(made) :]
    return window


def pack(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each piece so that no window holds more than ``capacity``."""
    ways = max(1, -(-int(lengths.sum()) // capacity))
    while True:
        window = difference(lengths, ways)
        if len(lengths) == 0 or np.bincount(window, lengths).max() <= capacity:
            return window
        ways += max(1, ways // 500)


def cuts(n: int, window: int) -> list[int]:
    """Piece lengths of a document of ``n`` tokens: full windows, then equal parts of the rest."""
    full, rest = divmod(n, window)
    parts = -(-rest // (window // 4))
    return [window] * full + [rest // parts + (i < rest % parts) for i in range(parts)]


def _offsets(window: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    order = np.argsort(window, kind="stable")
    before = np.cumsum(lengths[order]) - lengths[order]
    first = np.r_[True, np.diff(window[order]) != 0]
    starts = np.maximum.accumulate(np.where(first, before, 0))
    out = np.empty(len(window), dtype=np.int64)
    out[order] = before - starts
    return out


def pack_documents(
    docs: DataFrame, encoder: Encoder, key: str = "doc_id", text: str = "text", window: int = WINDOW, end: int = END_TOKEN
) -> DataFrame:
    """One row per piece: its place in the document and in its sequence.

    Returns ``key``, ``start`` and ``length`` of the piece in the document's
    ids, ``ids_crc32`` of its little-endian 32-bit ids, ``doc_tokens`` with
    the end token, ``sequence_id`` and ``offset`` there. Every row of ``docs``
    is packed, repeated rows and null keys too; a null or empty text is an end
    token alone. An empty table gives no pieces. Other columns are left out.
    """
    rows = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("__text"))
    schema = rows.select(key).schema
    for field in docs.sparkSession.createDataFrame([], PIECE_SCHEMA).schema:
        schema = schema.add(field)
    shared = docs.sparkSession.sparkContext.broadcast(encoder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared.value.encode
        sequence = TaskContext.get().partitionId() * SEQUENCES_PER_TASK

        def placed(keys: list, pieces: list) -> pa.RecordBatch:
            nonlocal sequence
            start, length, crc, total = np.array(pieces, dtype=np.int64).T
            at, offset = np.empty_like(start), np.zeros_like(start)
            full = length == window
            at[full] = np.arange(full.sum())
            at[~full] = pack(length[~full], window) + full.sum()
            if not full.all():
                offset[~full] = _offsets(at[~full], length[~full])
            ids = at + sequence
            sequence += int(at.max()) + 1
            columns = [pa.concat_arrays(keys), start, length, crc, total, ids, offset]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=schema.names)

        keys, pieces, waiting = [], [], 0
        for batch in steps(batches, 100):
            repeat = []
            for i, t in enumerate(batch.column(1).to_pylist()):
                ids = np.append(encode(t), np.uint32(end)).astype("<u4")
                start = 0
                for length in cuts(len(ids), window):
                    pieces.append((start, length, zlib.crc32(ids[start : start + length]), len(ids)))
                    repeat.append(i)
                    start += length
                waiting += len(ids) % window
            keys.append(batch.column(0).take(pa.array(repeat)))
            if waiting >= GROUP_WINDOWS * window:
                yield placed(keys, pieces)
                keys, pieces, waiting = [], [], 0
        if pieces:
            yield placed(keys, pieces)

    return rows.mapInArrow(run, schema)
