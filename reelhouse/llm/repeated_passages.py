"""Removal of passages that occur more than once, by sharded suffix arrays.

A byte is repeated if a string of ``length`` bytes that covers it also starts
anywhere else in the corpus. Documents are brought together piece by piece:

1. Every window of ``length`` bytes has an anchor, the shorter string inside it
   with the lowest hash. Equal windows have equal anchors, so only stretches
   of text around an anchor that occurs elsewhere can hold a repeat. About one
   position in a hundred is an anchor, and only their hashes are shuffled.
2. Equal stretches around one anchor are counted before anything is sorted:
   all their windows are repeated, and one of them stands for all.
3. Where an anchor has different stretches, these form a shard. Its suffix
   array is built by Larsson-Sadakane refinement in numpy, which doubles the
   sorted depth and only touches groups that are not single yet; walking it as
   Kasai does, with the common prefix of one suffix carried over to the next,
   gives the windows that occur twice.
4. An anchor with more than ``BLOCK`` stretches is cut into several shards.
   Every two of them are merged by binary search of one's window hashes in the
   other's.
5. Each document gets its repeated stretches back and drops them.

Passages can also be measured in words, since a number of words has no fixed
number of bytes. The same steps then run over word hashes in place of bytes;
windows of ``length`` bytes are only looked at where they hold fewer words than
that, as in scripts written without spaces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.arrow import map_batches
from reelhouse.llm.shingles import mixed, word_edges, word_hashes
from reelhouse.session import shuffle_partitions
from reelhouse.sources.work import materialize

LENGTH = 400
# Stretches of one anchor in one shard.
BLOCK = 2_000
# Bytes whose suffix array is built at once, unless one anchor's shard has more.
SHARD_BYTES = 2_000_000

_STEP = 0xD6E8FEB86659FD93
_BYTE = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)


class _Hashes:
    """Hashes of any part of a text, from running sums of code x step ** position; a code stands for a byte or a word."""

    _up = np.ones(1, np.uint64)
    _down = np.ones(1, np.uint64)

    def __init__(self, codes: np.ndarray):
        n = len(codes)
        if len(self._up) < n + 1:
            size = 2 * n + 1
            type(self)._up = np.cumprod(np.r_[np.uint64(1), np.full(size, np.uint64(_STEP))])
            type(self)._down = np.cumprod(np.r_[np.uint64(1), np.full(size, np.uint64(pow(_STEP, -1, 1 << 64)))])
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(codes * self._up[:n], out=self.sums[1:])

    def at(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self._down[starts] + (ends - starts).astype(np.uint64))

    def all(self, length: int) -> np.ndarray:
        n = len(self.sums) - length
        return mixed((self.sums[length:] - self.sums[:n]) * self._down[:n])


def _codes(data: bytes, unit: int = 1) -> np.ndarray:
    """Codes of a text given as bytes (``unit`` 1) or as its word hashes of 8 bytes each (``unit`` 8)."""
    return _BYTE[np.frombuffer(data, np.uint8)] if unit == 1 else np.frombuffer(data, np.uint64)


def stretches(codes: np.ndarray, length: int, wanted: np.ndarray | None = None) -> np.ndarray:
    """Anchor hash, stretch hash, first window and number of windows of each stretch of a text.

    The columns of the result are those four, as 64-bit integers. ``wanted``
    tells for each window whether it belongs to a stretch; all do by default.
    """
    if len(codes) < length or wanted is not None and not wanted.any():
        return np.zeros((0, 4), np.int64)
    gram = length // 2
    width = length - gram + 1
    hashes = _Hashes(codes)
    grams = hashes.all(gram)
    # The lowest hash of each run of `width` grams, with its place in the lower half: the first of equal ones wins.
    keys = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    padded = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max)
    padded[: len(keys)] = keys
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = len(codes) - length + 1
    anchors = (np.minimum(behind[:windows], ahead[width - 1 : width - 1 + windows]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.r_[True, anchors[1:] != anchors[:-1]]
    if wanted is not None:
        new[1:] |= wanted[1:] != wanted[:-1]
    first = np.flatnonzero(new)
    count = np.diff(np.r_[first, windows])
    if wanted is not None:
        first, count = first[wanted[first]], count[wanted[first]]
    anchor = anchors[first]
    whole = hashes.at(first, first + count - 1 + length) ^ mixed((anchor - first).astype(np.uint64))
    return np.stack([grams[anchor].view(np.int64), whole.view(np.int64), first, count], axis=1)


def stretches_by_word(data: bytes, length: int, words: int) -> np.ndarray:
    """Stretches of windows of ``words`` words, and of ``length`` bytes where these hold fewer whole words.

    Anchors of the first kind are odd, those of the second even.
    """
    begun = np.zeros(len(data) + 1, np.int64)
    begun[word_edges(data)[0] + 1] = 1
    begun = np.cumsum(begun)
    # Of the words that begin after a window's first byte, all but the last are whole.
    few = begun[length:] - begun[1 : max(len(data) - length, -1) + 2] <= words
    of_words = stretches(word_hashes(data), words)
    of_bytes = stretches(_codes(data), length, few)
    of_words[:, 0] |= 1
    of_bytes[:, 0] &= ~1
    return np.concatenate([of_words, of_bytes])


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in order of their first ``depth`` symbols (at least), by Larsson-Sadakane refinement.

    ``symbols`` are above 0 and below 2 ** 32. Groups of suffixes that are equal so far are
    sorted by the group of the suffix that follows at the present depth, which
    doubles the depth; suffixes alone in their group are done.
    """
    n = len(symbols)
    padded = np.r_[symbols.astype(np.uint64), np.zeros(4, np.uint64)]
    reached = 4 if symbols.max() < 1 << 16 else 2
    key = padded[:n].copy()
    for i in range(1, reached):
        key = key << np.uint64(64 // reached) | padded[i : n + i]
    order = np.argsort(key, kind="stable")
    by_key = key[order]
    head = np.r_[True, by_key[1:] != by_key[:-1]]
    rank = np.zeros(n + 1, np.int64)  # of each suffix: the place of its group, from 1; 0 past the end
    rank[order] = np.maximum.accumulate(np.where(head, np.arange(1, n + 1), 0))
    open_places = np.arange(n)
    while reached < depth:
        alone = head & np.r_[head[1:], True]
        open_places = open_places[~alone]
        if not len(open_places):
            break
        suffixes = order[open_places]
        key = rank[suffixes] * (n + 1) + rank[np.minimum(suffixes + reached, n)]
        by = np.argsort(key, kind="stable")
        suffixes, key = suffixes[by], key[by]
        order[open_places] = suffixes
        head = np.r_[True, key[1:] != key[:-1]]
        rank[suffixes] = np.maximum.accumulate(np.where(head, open_places + 1, 0))
        reached *= 2
    return order


def repeated_windows(texts: list[bytes], length: int, unit: int = 1) -> list[np.ndarray]:
    """For each text, whether the window at each position also occurs elsewhere among ``texts``.

    Positions and ``length`` count bytes, or word hashes of ``unit`` bytes.
    """
    data = bytes(unit).join(texts)
    ends = np.cumsum([len(t) // unit + 1 for t in texts]) - 1
    if unit == 1:
        symbols = np.frombuffer(data, np.uint8).astype(np.int64) + 1
    else:
        symbols = np.unique(np.frombuffer(data, np.uint64), return_inverse=True)[1].astype(np.int64) + 1
    symbols[ends[:-1]] = symbols.max() + 1 + np.arange(len(texts) - 1)  # a different end for every text
    order = suffix_array(symbols, length)
    n = len(symbols)
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    beside = np.r_[-1, order, -1]
    before, after = beside[place].tolist(), beside[place + 2].tolist()
    found = np.zeros(n, bool)
    starts = np.r_[0, ends[:-1] + 1]

    def part(start: int, size: int) -> bytes:
        return data[start * unit : (start + size) * unit]

    for start, end in zip(starts.tolist(), ends.tolist()):
        i, last = start, end - length
        while i <= last:
            window = part(i, length)
            j = next((j for j in (before[i], after[i]) if j >= 0 and part(j, length) == window), -1)
            if j < 0:
                i += 1
                continue
            # The suffixes one place on share one place less: every window up to the common prefix's end is found at once.
            common, step = length, 64 // unit
            while i + common + step <= end and part(i + common, step) == part(j + common, step):
                common += step
            found[i : i + common - length + 1] = True
            i += common - length + 1
    return [found[s : max(s, e - length + 1)] for s, e in zip(starts, ends)]


def shared_windows(
    texts: list[bytes], others: list[bytes], length: int, unit: int = 1
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Windows of each side that occur on the other, by binary search in its sorted window hashes."""
    sides = [[_Hashes(_codes(t, unit)).all(length) for t in side] for side in (texts, others)]
    tables = [np.sort(np.concatenate(side)) for side in sides]

    def in_table(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
        return table[np.minimum(np.searchsorted(table, hashes), len(table) - 1)] == hashes

    return tuple([in_table(h, table) for h in side] for side, table in zip(sides, reversed(tables)))


def runs(flags: np.ndarray) -> list[tuple[int, int]]:
    """First position and length of each run of true values."""
    edges = np.flatnonzero(np.diff(np.r_[0, flags.astype(np.int8), 0]))
    return list(zip(edges[::2].tolist(), (edges[1::2] - edges[::2]).tolist()))


def _find(shards: DataFrame, length: int, words: int | None) -> DataFrame:
    """Repeated windows of stretches: ``anchor``, ``stretch``, ``first`` and ``windows``.

    ``shards`` has ``task`` (rows of a task lie together), ``side`` (0, or 0 and
    1 where two shards are merged), ``anchor``, ``stretch`` and ``piece``. With
    ``words``, pieces of odd anchors are compared word by word.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        waiting: dict[int, list[tuple]] = {1: [], 8: []}  # by bytes of a unit
        window = {1: length, 8: words}

        def add(rows, flags):
            for (_, anchor, stretch, _), found in zip(rows, flags):
                out.extend((anchor, stretch, first, count) for first, count in runs(found))

        def sort_waiting(unit: int):
            if waiting[unit]:
                add(waiting[unit], repeated_windows([r[3] for r in waiting[unit]], window[unit], unit))
                waiting[unit].clear()

        def close(rows: list[tuple]):
            unit = 8 if words and rows and rows[0][1] & 1 else 1
            if unit == 8:
                rows = [(*r[:3], word_hashes(r[3]).tobytes()) for r in rows]
            if any(r[0] for r in rows):
                a, b = [r for r in rows if not r[0]], [r for r in rows if r[0]]
                if a and b:
                    for side, flags in zip((a, b), shared_windows([r[3] for r in a], [r[3] for r in b], window[unit], unit)):
                        add(side, flags)
            elif len(rows) > 1:
                if len(waiting[unit]) + len(rows) > 60_000 or sum(len(r[3]) for r in waiting[unit]) > SHARD_BYTES:
                    sort_waiting(unit)
                waiting[unit].extend(rows)

        def written() -> pa.RecordBatch:
            columns = list(zip(*out)) or [()] * 4
            out.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns], names=["anchor", "stretch", "first", "windows"]
            )

        task, rows = None, []
        for batch in batches:
            for key, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if key != task:
                    close(rows)
                    task, rows = key, []
                rows.append(tuple(row))
            yield written()
        close(rows)
        for unit in waiting:
            sort_waiting(unit)
        yield written()

    return shards.mapInArrow(run, "anchor long, stretch long, first long, windows long")


def _merged(spans: list) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def remove_repeats(docs: DataFrame, length: int = LENGTH, as_text: bool = False, words: int | None = None) -> DataFrame:
    """Add ``removed`` and ``kept`` to every row of ``docs``.

    ``removed`` lists the maximal repeated byte ranges of ``text`` (start and
    end in its UTF-8 bytes), in order, and ``kept`` holds the remaining bytes;
    a range may begin or end inside a character. With ``as_text``, ``kept`` is
    text instead, without the rests of such characters. With ``words``, every
    run of that many words that occurs more than once goes as well, whatever its
    bytes and the white space between its words. Repeats are judged on
    the input, so every occurrence goes. Null texts count as empty, and texts
    shorter than a passage lose nothing. Repeated rows are repeats of each
    other. An empty table gives an empty result. Existing columns called
    ``removed`` or ``kept`` are replaced; others pass unchanged.
    """
    spark = docs.sparkSession
    partitions = shuffle_partitions(spark)
    rows = docs.drop("removed", "kept")
    key = F.xxhash64(*[c for c in ("doc_id", "text") if c in rows.columns])
    texts = rows.select(key.alias("row"), F.coalesce("text", F.lit("")).alias("text"))

    def listed(batch):
        data = [t.encode("utf-8") for t in batch.column(1).to_pylist()]
        found = [stretches_by_word(d, length, words) if words else stretches(_codes(d), length) for d in data]
        of_row = np.repeat(np.asarray(batch.column(0)), [len(f) for f in found])
        return [of_row, *np.concatenate(found).T]

    all_stretches = materialize(
        map_batches(texts, listed, "row long, anchor long, stretch long, first long, windows long", rows=100)
    )
    # Stored, so that Spark can split the join below where an anchor is very common.
    anchors = materialize(
        all_stretches.groupBy("anchor")
        .agg(F.count(F.lit(1)).alias("n"), (F.min("stretch") != F.max("stretch")).alias("varied"))
        .where("n > 1")
        .select("anchor", "varied")
    )
    repeated = materialize(all_stretches.join(anchors, "anchor"))
    different = (
        repeated.groupBy("anchor", "stretch", "varied")
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "first", "windows")).alias("at"))
        .select("anchor", "stretch", "varied", "n", "at.*")
    )
    different = materialize(different)

    varied = different.where("varied")
    shards = varied.groupBy("anchor").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("shards"))
    own = F.pmod(F.xxhash64("stretch"), F.col("shards"))
    places = (
        varied.join(shards, "anchor")
        .select("row", "anchor", "stretch", "first", "windows", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)).alias("other"))
        .select(
            "row",
            F.struct(
                F.xxhash64("anchor", F.least("own", "other"), F.greatest("own", "other")).alias("task"),
                (F.col("own") > F.col("other")).cast("int").alias("side"),
                "anchor",
                "stretch",
                "first",
                "windows",
            ).alias("place"),
        )
        .groupBy("row")
        .agg(F.collect_list("place").alias("places"))
    )

    def cut(batch):
        out = []
        for text, asked in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            data = text.encode("utf-8")
            edges = word_edges(data) if words else None
            for p in asked:
                if words and p["anchor"] & 1:
                    piece = data[edges[0][p["first"]] : edges[1][p["first"] + p["windows"] - 2 + words]]
                else:
                    piece = data[p["first"] : p["first"] + p["windows"] - 1 + length]
                out.append((p["task"], p["side"], p["anchor"], p["stretch"], piece))
        return list(zip(*out)) or [()] * 5

    pieces = map_batches(
        texts.dropDuplicates(["row"]).join(places, "row").select("text", "places"),
        cut,
        "task long, side int, anchor long, stretch long, piece binary",
        rows=100,
    )
    found = _find(pieces.repartition(partitions, "task").sortWithinPartitions("task"), length, words)
    whole = different.where("n > 1").select("anchor", "stretch", F.lit(0).cast("long").alias("from"), F.col("windows").alias("count"))
    in_words = F.lit(False) if words is None else F.col("anchor").bitwiseAND(1) == 1
    size = F.lit(length) if words is None else F.when(in_words, words).otherwise(length)
    spans = (
        repeated.select("row", "anchor", "stretch", "first")
        .join(whole.unionByName(found.select("anchor", "stretch", F.col("first").alias("from"), F.col("windows").alias("count"))), ["anchor", "stretch"])
        .select("row", (F.col("first") + F.col("from")).alias("start"), "count", size.alias("size"), in_words.alias("in_words"))
        .select("row", F.struct("start", (F.col("start") + F.col("count") - 1 + F.col("size")).alias("end"), "in_words").alias("span"))
        .groupBy(F.col("row").alias("__row"))
        .agg(F.collect_set("span").alias("__spans"))
    )
    joined = rows.withColumn("__key", key).join(spans, F.col("__key") == F.col("__row"), "left").drop("__key", "__row")
    at = rows.columns.index("text")

    def removed(batch):
        ranges, kept = [], []
        for text, spans in zip(batch.column(at).to_pylist(), batch.columns[-1].to_pylist()):
            data = (text or "").encode("utf-8")
            found = [(s["start"], s["end"]) for s in spans or () if not s["in_words"]]
            if len(found) < len(spans or ()):
                first, last = word_edges(data)
                found += [(int(first[s["start"]]), int(last[s["end"] - 1])) for s in spans if s["in_words"]]
            merged = _merged(found)
            ends = [0, *[e for _, e in merged]]
            starts = [*[s for s, _ in merged], len(data)]
            ranges.append([{"start": s, "end": e} for s, e in merged])
            rest = b"".join(data[a:b] for a, b in zip(ends, starts))
            kept.append(rest.decode("utf-8", "ignore") if as_text else rest)
        return [*batch.columns[:-1], ranges, kept]

    kind = "string" if as_text else "binary"
    schema = spark.createDataFrame([], f"removed array<struct<start:long,end:long>>, kept {kind}").schema
    return map_batches(joined, removed, type(schema)([*rows.schema, *schema]), rows=200)
