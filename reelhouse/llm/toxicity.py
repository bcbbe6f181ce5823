"""Toxicity by comparing class-conditional Kneser-Ney models.

One model is estimated from documents marked toxic and one from ordinary
ones. A word counts by its contexts, the Kneser-Ney continuation count: how
many different words precede it, so copies of a document do not inflate it.
Counts are discounted by Kneser-Ney's three discounts, and what both classes
free is shared out by a backoff to the word's beginning: first the other words
with the same six letters, then those with the same four, then all words. Rare
and inflected forms so take after the words they come from.

A document is judged by its length-normalised log-likelihood ratio over the
whole text and over its strongest expressions (one and two words, and a window
of sixteen), since a long document may hold one toxic line. A logistic
calibration turns these into a score, which never falls when one of them rises;
each marked document is calibrated with its own contexts taken out of the counts.

Counts that many contexts stand behind are sent to every executor. A large
corpus has more; those stay in a stored table and are joined to the texts.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from reelhouse.llm.arrow import map_batches
from reelhouse.llm.shingles import word_hashes
from reelhouse.sources.work import materialize

_WORD = re.compile(r"[^\W\d_]+")
# Letters of the beginnings that a word backs off to, longest first.
BEGINNINGS = (6, 4)
# Counts sent to every executor, at most (16 bytes each); others are joined by a shuffle.
HELD = 2_000_000
# Marked documents the calibration is fitted on, at most.
CALIBRATION_ROWS = 20_000
WINDOW = 16
# Marks (an id and a number each) sent to every executor, at most; more are joined by a shuffle.
BROADCAST_MARKS = 1_000_000


def words(text: str | None) -> list[str]:
    """Runs of letters in lower case."""
    return _WORD.findall((text or "").lower())


def contexts(found: list[str]) -> set[tuple[str, int]]:
    """Each different word with the hash of each different word before it; the first word has the context 0."""
    return set(zip(found, [0, *[zlib.crc32(w.encode()) for w in found[:-1]]]))


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """Kneser-Ney discounts of counts 1, 2 and from 3, from how many words have counts 1 to 4."""
    if not (n1 and n2 and n3):
        return 0.5, 0.5, 0.5
    y = n1 / (n1 + 2 * n2)
    raw = 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3
    return tuple(float(np.clip(d, 0.05, i + 0.95)) for i, d in enumerate(raw))


def sequence_keys(found: list[str]) -> np.ndarray:
    """64-bit keys of words (first row) and of their beginnings, one row for each of ``BEGINNINGS``."""
    levels = [found, *[[f"{w[:n]}{n}" for w in found] for n in BEGINNINGS]]
    return np.stack([word_hashes(" ".join(level).encode()).view(np.int64) for level in levels])


@dataclass
class ToxicityModel:
    """Contexts of words and beginnings in toxic and in ordinary documents, by ascending key.

    ``toxic_share`` is the toxic part of all contexts. ``rest`` is a table of
    the counts that are not held (``key``, ``toxic``, ``ordinary``), if any.
    """

    toxic_share: float = 0.5
    discounts: np.ndarray = field(default_factory=lambda: np.full((2, 4), 0.5))
    keys: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    counts: np.ndarray = field(default_factory=lambda: np.zeros((0, 2), np.int32))
    rest: DataFrame | None = None
    centre: np.ndarray = field(default_factory=lambda: np.zeros(4))
    spread: np.ndarray = field(default_factory=lambda: np.ones(4))
    weights: np.ndarray = field(default_factory=lambda: np.r_[np.zeros(4), -2.0])

    def holds(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(keys.shape, bool)
        return self.keys[np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)] == keys

    def look_up(self, keys: np.ndarray, more: dict[int, tuple[int, int]]) -> np.ndarray:
        """Toxic and ordinary contexts of each key; ``more`` has counts that are not held."""
        held = self.holds(keys)
        counts = np.zeros((*keys.shape, 2))
        counts[held] = self.counts[np.searchsorted(self.keys, keys[held])]
        if more:
            counts[~held] = [more.get(k, (0, 0)) for k in keys[~held].tolist()]
        return counts

    def ratios(self, counts: np.ndarray, mark: int | None = None, less: np.ndarray | int = 0) -> np.ndarray:
        """Log-likelihood ratio of each word, from the contexts of itself and of its beginnings.

        A beginning counts the words that no longer sequence covers. ``less``
        contexts of class ``mark`` are taken out of the words' own.
        """
        own = counts - np.concatenate([np.zeros_like(counts[:1]), counts[:-1]])
        if mark is not None:
            own[0, :, 1 - mark] = np.maximum(own[0, :, 1 - mark] - less, 0)
        share = np.full(counts.shape[1], self.toxic_share)
        for toxic, ordinary in reversed(np.moveaxis(own, 2, 1)):
            taken = [d[np.minimum(n, 3).astype(int)] for d, n in zip(self.discounts, (toxic, ordinary))]
            total = toxic + ordinary
            share = np.where(total > 0, (toxic - taken[0] + (taken[0] + taken[1]) * share) / np.maximum(total, 1), share)
        return np.log(share / (1 - share)) - np.log(self.toxic_share / (1 - self.toxic_share))

    def features(
        self, texts: Sequence[str | None], marks: Sequence[int] | None = None, more: dict[int, tuple[int, int]] | None = None
    ) -> np.ndarray:
        """Strongest word, strongest two words, strongest window and whole text, each as a mean per word.

        ``marks`` are given for documents that the counts include, and take each out of them.
        """
        split = [words(t) for t in texts]
        place = {w: i for i, w in enumerate(dict.fromkeys(w for found in split for w in found))}
        out = np.zeros((len(split), 4))
        if not place:
            return out
        counts = self.look_up(sequence_keys(list(place)), more or {})
        ratios = self.ratios(counts) if marks is None else None
        for row, found, mark in zip(out, split, marks or [None] * len(split)):
            if not found:
                continue
            at = np.array([place[w] for w in found])
            if ratios is None:
                own = Counter(place[w] for w, _ in contexts(found))
                different = np.array(sorted(own))
                without = self.ratios(counts[:, different], mark, np.array([own[i] for i in different.tolist()]))
                per_word = without[np.searchsorted(different, at)]
            else:
                per_word = ratios[at]
            run = np.cumsum(np.r_[0.0, per_word])
            size = min(WINDOW, len(per_word))
            top = np.sort(np.partition(per_word, -2)[-2:]) if len(per_word) > 1 else np.r_[0.0, per_word]
            row[:] = top[1], top.mean(), (run[size:] - run[:-size]).max() / size, per_word.mean()
        return out

    def scores(self, features: np.ndarray) -> np.ndarray:
        z = np.c_[(features - self.centre) / self.spread, np.ones(len(features))] @ self.weights
        return 1 / (1 + np.exp(-np.clip(z, -35, 35)))

    def calibrate(self, features: np.ndarray, marks: np.ndarray, ridge: float = 0.1) -> None:
        """Fit the logistic calibration by Newton's method, without features that would count against toxicity."""
        self.centre, self.spread = features.mean(axis=0), features.std(axis=0) + 1e-6
        x = np.c_[(features - self.centre) / self.spread, np.ones(len(features))]
        used = np.ones(x.shape[1], bool)
        while True:
            part, w = x[:, used], np.zeros(used.sum())
            for _ in range(30):
                p = 1 / (1 + np.exp(-np.clip(part @ w, -35, 35)))
                curve = (part * (p * (1 - p))[:, None]).T @ part + ridge * np.eye(len(w))
                w = w - np.linalg.solve(curve, part.T @ (p - marks) + ridge * w)
            self.weights = np.zeros(x.shape[1])
            self.weights[used] = w
            if (self.weights[:-1] >= 0).all():
                return
            used[np.argmin(self.weights[:-1])] = False


def _marked(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """``mark`` and text of the marked documents; texts are only shuffled for more than ``BROADCAST_MARKS`` marks."""
    marks = marks.where(F.col("doc_id").isNotNull() & F.col("mark").isNotNull())
    marks = marks.select("doc_id", F.col("mark").cast("int").alias("mark"))
    if marks.count() <= BROADCAST_MARKS:
        marks = F.broadcast(marks)
    return docs.select("doc_id", F.col("text").alias("__text")).join(marks, "doc_id")


def count_contexts(marked: DataFrame) -> DataFrame:
    """``word``, and its different contexts in ``toxic`` and in ``ordinary`` documents."""

    def listed(batch):
        pairs = {
            (mark, word, context)
            for mark, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            for word, context in contexts(words(text))
        }
        return list(zip(*pairs)) or [[], [], []]

    rows = map_batches(marked.select("mark", "__text"), listed, "mark int, word string, context long")
    return rows.distinct().groupBy("word").agg(
        F.sum("mark").alias("toxic"), F.sum(F.lit(1) - F.col("mark")).alias("ordinary")
    )


def count_sequences(counts: DataFrame) -> DataFrame:
    """``key``, ``toxic`` and ``ordinary`` of all words and of their beginnings."""

    def keyed(batch):
        keys = sequence_keys(batch.column(0).to_pylist())
        return [keys.ravel(), *[np.tile(np.asarray(c), len(keys)) for c in batch.columns[1:]]]

    rows = map_batches(counts.select("word", "toxic", "ordinary"), keyed, "key long, toxic long, ordinary long")
    return rows.groupBy("key").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def _features(rows: DataFrame, text: str, model: ToxicityModel, finish, schema: str | StructType) -> DataFrame:
    """Apply ``finish(model, batch, more)`` to ``rows``, whose column ``text`` names holds the texts.

    ``more`` has the counts of sequences in these texts that the model does not hold.
    """
    shared = rows.sparkSession.sparkContext.broadcast(replace(model, rest=None))
    if model.rest is None:
        return map_batches(rows, lambda b: finish(shared.value, b, {}), schema)

    def missing(batch):
        found = []
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if own := list(set(words(text))):
                keys = np.unique(sequence_keys(own))
                found += [(key, k) for k in keys[~shared.value.holds(keys)].tolist()]
        return list(zip(*found)) or [[], []]

    of_text = F.xxhash64(text)
    asked = map_batches(rows.select(of_text.alias("__of"), text), missing, "__of long, key long").distinct()
    found = asked.join(model.rest, "key").groupBy("__of").agg(F.collect_list(F.struct("key", "toxic", "ordinary")).alias("__more"))
    joined = rows.withColumn("__of", of_text).join(found, "__of", "left").select(*rows.columns, "__more")

    def finished(batch):
        more = {m["key"]: (m["toxic"], m["ordinary"]) for of_row in batch.columns[-1].to_pylist() for m in of_row or ()}
        return finish(shared.value, batch.select(batch.schema.names[:-1]), more)

    return map_batches(joined, finished, schema)


def fit(docs: DataFrame, marks: DataFrame) -> ToxicityModel:
    """Estimate both models from every marked document (``doc_id``, ``mark`` 1 for toxic).

    Of the counts, totals and those with the most contexts (``HELD`` at most)
    reach the driver; the others stay in a stored table.
    """
    counts = materialize(count_contexts(_marked(docs, marks)))
    totals = counts.agg(
        *[F.sum(c).alias(c) for c in ("toxic", "ordinary")],
        *[F.count_if(F.col(c) == i).alias(f"{c}{i}") for c in ("toxic", "ordinary") for i in (1, 2, 3, 4)],
    ).first()
    if not (totals["toxic"] and totals["ordinary"]):
        return ToxicityModel()
    sequences = materialize(count_sequences(counts))
    size, least, held = F.col("toxic") + F.col("ordinary"), 0, 0
    if sequences.count() > HELD:
        for contexts_of, n in sorted(sequences.groupBy(size.alias("size")).count().collect(), reverse=True):
            held += n
            if held > HELD:
                least = contexts_of + 1
                break
    table = sequences.where(size >= least).toArrow()  # columns, since a row object for each count would fill the driver
    keys, *contexts_by_class = [table[c].to_numpy() for c in ("key", "toxic", "ordinary")]
    by_key = np.argsort(keys)
    model = ToxicityModel(
        toxic_share=totals["toxic"] / (totals["toxic"] + totals["ordinary"]),
        discounts=np.array([[0.0, *discounts(*[totals[f"{c}{i}"] for i in (1, 2, 3, 4)])] for c in ("toxic", "ordinary")]),
        keys=keys[by_key],
        counts=np.stack(contexts_by_class, axis=1).astype(np.int32)[by_key],
        rest=sequences.where(size < least) if least else None,
    )

    chosen = marks.where("mark is not null").orderBy(F.xxhash64("doc_id"), "doc_id", "mark").limit(CALIBRATION_ROWS)

    def features(model, batch, more):
        return [batch.column(0), model.features(batch.column(1).to_pylist(), batch.column(0).to_pylist(), more).tolist()]

    sample = _features(_marked(docs, chosen).select("mark", "__text"), "__text", model, features, "mark int, features array<double>").toPandas()
    model.calibrate(np.array(sample["features"].tolist()), sample["mark"].to_numpy(dtype=float))
    return model


def score(docs: DataFrame, model: ToxicityModel, output: str = "score") -> DataFrame:
    """Add ``output``, from 0 to 1 and higher for toxic texts, to every row of ``docs``.

    Null and empty texts score like a text without evidence; repeated rows are
    all kept; an empty table gives an empty result; other columns pass
    unchanged, but for one called ``output``, which is replaced. Without marked
    documents of both kinds the model scores every text alike and low.
    """
    rows = docs.drop(output)
    at = rows.columns.index("text")

    def scored(model, batch, more):
        return [*batch.columns, model.scores(model.features(batch.column(at).to_pylist(), more=more))]

    return _features(rows, "text", model, scored, StructType([*rows.schema, StructField(output, DoubleType())]))
