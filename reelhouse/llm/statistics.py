"""Statistics of a text that tell prose from junk.

Words are runs of characters other than space and the control characters
tab to carriage return. All counts are over the whole text; null counts as
empty.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.arrow import map_batches

# Counts of a text, in the order of ``count``.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Rates derived from them and from the text's bytes, in the order of ``describe``.
FEATURES = (
    "log_words",
    "word_length",
    "symbols_per_word",
    "repeat_share",
    "dup_line_share",
    "capital_share",
    "exclamations_per_word",
    "digit_share",
    "stops_per_word",
    "distinct_share",
)

_SPACE = np.frombuffer(b" \t\n\v\f\r", np.uint8)
_SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
_STOPS = np.frombuffer(b".,;:?", np.uint8)
_UPPER, _LOWER, _DIGITS = slice(65, 91), slice(97, 123), slice(48, 58)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def repeated_words(hashes: np.ndarray, size: int = 3) -> int:
    """Words inside a window of ``size`` words that the text has at least twice."""
    n = len(hashes) - size + 1
    if n < 2:
        return 0
    keys = hashes[:n].copy()
    for i in range(1, size):
        keys = keys * _MIX + hashes[i : i + n]
    by_key = np.sort(keys)
    twice = by_key[1:][by_key[1:] == by_key[:-1]]
    if not len(twice):
        return 0
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    found = twice[at] == keys
    covered = np.zeros(len(hashes), dtype=bool)
    for i in range(size):
        covered[i : i + n] |= found
    return int(covered.sum())


def describe(text: str | None) -> tuple[list[int], list[float]]:
    """The ``COUNTS`` and the ``FEATURES`` of one text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    n = len(words)
    if not n:
        return [0] * len(COUNTS), [0.0] * len(FEATURES)
    of = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    word_chars = int(len(data) - of[0x80:0xC0].sum() - of[_SPACE].sum())
    symbols = int(of[_SYMBOLS].sum())
    lines = [line for line in data.split(b"\n") if line.strip()]
    dup_lines = len(lines) - len(set(lines))
    hashes = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    repeats = repeated_words(hashes)
    capitals, letters = of[_UPPER].sum(), of[_UPPER].sum() + of[_LOWER].sum()
    features = [
        float(np.log1p(n)),
        word_chars / n,
        symbols / n,
        repeats / n,
        dup_lines / len(lines),
        float(capitals / max(letters, 1)),
        float(of[33] / n),
        float(of[_DIGITS].sum() / word_chars),
        float(of[_STOPS].sum() / n),
        len(set(words)) / n,
    ]
    return [n, word_chars, symbols, dup_lines, repeats], features


def feature_rows(texts: Iterable[str | None]) -> np.ndarray:
    """The ``FEATURES`` of each text, one row per text."""
    rows = [describe(t)[1] for t in texts]
    return np.array(rows, dtype=np.float64).reshape(len(rows), len(FEATURES))


def sampled_features(docs: DataFrame, marks: DataFrame, size: int, key: str = "doc_id", text: str = "text"):
    """Features and marks of at most ``size`` marked documents, as numpy arrays.

    ``marks`` has ``key`` and ``mark``. Where there are more than ``size``,
    those with the lowest hash of the key are taken, so reruns agree. Only
    their features reach the caller.
    """
    chosen = (
        marks.where(F.col(key).isNotNull() & F.col("mark").isNotNull())
        .select(key, F.col("mark").cast("int").alias("mark"))
        .orderBy(F.xxhash64(key), key, "mark")
        .limit(size)
    )
    rows = docs.select(key, F.col(text).alias("__text")).join(F.broadcast(chosen), key)
    found = map_batches(
        rows.select(key, "mark", "__text"),
        lambda b: [b.column(0), b.column(1), list(feature_rows(b.column(2).to_pylist()))],
        f"key {dict(rows.dtypes)[key]}, mark int, features array<double>",
    ).toPandas()
    found = found.sort_values(["key", "mark"], kind="stable")
    features = np.array(found["features"].tolist(), dtype=np.float64).reshape(len(found), len(FEATURES))
    return features, found["mark"].to_numpy(dtype=np.int64)
