"""Word shingles of many texts at once, as 64-bit hashes in numpy.

Words are runs of bytes other than space and the control characters tab to
carriage return. A text's shingles are its runs of ``size`` words; a text with
fewer words has one shingle, the whole of it; a text without words has none.
The hashes are the same in every process.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_random = np.random.default_rng(20_240_601)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over all of them."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def word_edges(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of one text starts and ends."""
    inside = np.r_[False, ~_SPACES[np.frombuffer(data, np.uint8)], False]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: bytes) -> np.ndarray:
    """The hash of each word of one text."""
    raw = np.frombuffer(data, np.uint8)
    starts, ends = word_edges(data)
    if not len(starts):
        return np.zeros(0, np.uint64)
    # Sum of (byte code x step ** place in the word), by powers that run over each word.
    place = np.arange(len(raw)) - np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(raw)]))
    values = _BYTE[raw] * _powers(int(place.max()) + 1)[place]
    values[_SPACES[raw]] = 0
    return mixed(np.add.reduceat(values, starts) + (ends - starts).astype(np.uint64))


_power_table = np.ones(1, np.uint64)


def _powers(n: int) -> np.ndarray:
    global _power_table
    if len(_power_table) < n:
        _power_table = np.cumprod(np.r_[np.uint64(1), np.full(2 * n, _STEP)])
    return _power_table


def shingle_set(text: str | None, size: int, fold_case: bool = True) -> np.ndarray:
    """The distinct shingle hashes of a text, in order; ``fold_case`` lowers A to Z first."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = word_hashes(data.lower() if fold_case else data)
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    keys = words[:n].copy()
    for i in range(1, size):
        keys = keys * _STEP + words[i : i + n]
    return np.unique(mixed(keys + np.uint64(size)))


def similarity(a: Sequence[int], b: Sequence[int]) -> tuple[int, int]:
    """Sizes of the intersection and of the union of two ordered sets."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common, len(a) + len(b) - common
