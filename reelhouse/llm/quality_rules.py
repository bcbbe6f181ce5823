"""Quality rules: base limits, then gradient-boosted trees over text statistics.

The trees are grown on quantile bins with second-order logistic boosting.
Chosen statistics are constrained: more symbols or more repetition can only
lower a document's score. A split that would break a constraint is refused,
and the values below a constrained split are kept on their side of its
midpoint. A fitted model is five flat arrays of nodes, and a batch of
documents walks all trees at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.arrow import map_batches
from reelhouse.llm.statistics import COUNTS, FEATURES, describe, sampled_features

# -1: the score may only fall as the statistic grows.
MONOTONE = {"symbols_per_word": -1, "repeat_share": -1, "dup_line_share": -1, "exclamations_per_word": -1}
# Labelled documents the trees are fitted on, at most.
SAMPLE_ROWS = 20_000
# Probability of good quality from which a document is kept.
KEEP_FROM = 0.5
MIN_WORDS = 50


@dataclass
class Trees:
    """All trees' nodes in flat arrays; ``feature`` is -1 at a leaf."""

    base: float
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of the positive label for each row."""
        at = np.broadcast_to(self.roots, (len(rows), len(self.roots))).copy()
        index = np.arange(len(rows))[:, None]
        while len(at) and (self.feature[at] >= 0).any():
            feature = self.feature[at]
            right = rows[index, np.maximum(feature, 0)] > self.threshold[at]
            at = np.where(feature >= 0, self.left[at] + right, at)
        return 1 / (1 + np.exp(-(self.base + self.value[at].sum(axis=1))))


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    monotone: np.ndarray,
    trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    bins: int = 64,
    penalty: float = 1.0,
    least_weight: float = 1.0,
) -> Trees:
    """Boost trees on ``labels`` (0 or 1); ``monotone`` has -1, 0 or 1 per column."""
    n, width = rows.shape
    share = (labels.sum() + 1) / (n + 2)
    base = float(np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(rows[:, j], np.linspace(0, 1, bins + 1)[1:-1])) if n else np.zeros(0) for j in range(width)]
    binned = np.stack([np.searchsorted(e, rows[:, j], side="left") for j, e in enumerate(edges)], axis=1)
    feature, threshold, left, value, roots = [], [], [], [], []
    raw = np.full(n, base)

    def leaf(g: float, h: float, low: float, high: float) -> float:
        return float(np.clip(-g / (h + penalty), low, high))

    def add() -> int:
        for column, blank in ((feature, -1), (threshold, 0.0), (left, 0), (value, 0.0)):
            column.append(blank)
        return len(feature) - 1

    def grow(node: int, members: np.ndarray, low: float, high: float, levels: int) -> None:
        g, h = gradient[members], hessian[members]
        own = leaf(g.sum(), h.sum(), low, high)
        best = (1e-6, None)
        for j in range(width) if levels else ():
            if not len(edges[j]):
                continue
            gl = np.cumsum(np.bincount(binned[members, j], g, bins + 1))[: len(edges[j])]
            hl = np.cumsum(np.bincount(binned[members, j], h, bins + 1))[: len(edges[j])]
            gr, hr = g.sum() - gl, h.sum() - hl
            vl = np.clip(-gl / (hl + penalty), low, high)
            vr = np.clip(-gr / (hr + penalty), low, high)
            loss = lambda v, a, b: a * v + 0.5 * (b + penalty) * v * v
            gain = loss(own, g.sum(), h.sum()) - loss(vl, gl, hl) - loss(vr, gr, hr)
            allowed = (hl >= least_weight) & (hr >= least_weight) & (monotone[j] * (vr - vl) >= 0)
            gain = np.where(allowed, gain, -np.inf)
            k = int(gain.argmax())
            if gain[k] > best[0]:
                best = (gain[k], (j, k, vl[k], vr[k]))
        if best[1] is None:
            value[node] = rate * own
            raw[members] += value[node]
            return
        j, k, vl, vr = best[1]
        middle = (vl + vr) / 2
        feature[node], threshold[node], left[node] = j, edges[j][k], add()
        add()
        goes_right = binned[members, j] > k
        limits = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}
        for side, (lo, hi) in zip((0, 1), limits[int(monotone[j])]):
            grow(left[node] + side, members[goes_right == side], lo, hi, levels - 1)

    for _ in range(trees if 0 < labels.sum() < n else 0):
        p = 1 / (1 + np.exp(-raw))
        gradient, hessian = p - labels, p * (1 - p)
        roots.append(add())
        grow(roots[-1], np.arange(n), -np.inf, np.inf, depth)
    return Trees(
        base,
        np.array(roots, dtype=np.int64),
        np.array(feature, dtype=np.int64),
        np.array(threshold, dtype=np.float64),
        np.array(left, dtype=np.int64),
        np.array(value, dtype=np.float64),
    )


def fit_quality(docs: DataFrame, marks: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Fit the trees on marked documents (``doc_id``, ``mark`` 1 for good), ``sample_rows`` at most."""
    features, labels = sampled_features(docs, marks, sample_rows)
    return fit_trees(features, labels, np.array([MONOTONE.get(f, 0) for f in FEATURES]))


def judge(docs: DataFrame, model: Trees, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts, base rule, score and verdict of every document.

    A document fails the base rule below ``MIN_WORDS`` words or when over half
    its words are in repeated three-word windows. The rest is kept from a
    score of ``KEEP_FROM``. A null or empty text has no words and fails;
    repeated rows and null keys are judged like any other; an empty table
    gives an empty result; other columns are left out. Without labels of both
    kinds the model has no trees and scores every document alike.
    """
    rows = docs.select(F.col(key), F.col(text).alias("__text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def verdicts(batch):
        found = [describe(t) for t in batch.column(1).to_pylist()]
        counts = np.array([c for c, _ in found], dtype=np.int64).reshape(-1, len(COUNTS))
        scores = shared.value.scores(np.array([f for _, f in found], dtype=np.float64).reshape(-1, len(FEATURES)))
        n_words, repeats = counts[:, 0], counts[:, 4]
        failed = (n_words < MIN_WORDS) | (100 * repeats > 50 * n_words)
        return [batch.column(0), *counts.T, failed, ~failed & (scores >= KEEP_FROM), scores]

    kind = rows.schema[0].dataType.simpleString()
    schema = f"`{key}` {kind}, {', '.join(f'{c} long' for c in COUNTS)}, base_failed boolean, kept boolean, score double"
    return map_batches(rows, verdicts, schema)
