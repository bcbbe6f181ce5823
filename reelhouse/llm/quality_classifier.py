"""A quality classifier from trusted positives and unlabelled text.

No negative labels are needed. The classifier minimises the non-negative
unbiased risk of positive-unlabelled learning: the loss on positives weighed
by the class prior, plus what the unlabelled documents lose as negatives after
the positives' part is taken out, which is never let below zero.

The class prior is estimated first. A first classifier tells positives from
unlabelled documents; over its thresholds, the share of unlabelled documents
above one divided by the share of positives above it is smallest where only
positives are left, and is the prior there.

All documents are the unlabelled ones. Their statistics are stored once, and
every step of the fit reads sums over them that Spark adds up; with the
logistic loss the risk is convex, so a few Newton steps are enough.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.arrow import map_batches
from reelhouse.llm.statistics import FEATURES, feature_rows, sampled_features
from reelhouse.sources.work import materialize, work_scope

# Trusted positives the classifier is fitted on, at most.
POSITIVE_ROWS = 20_000
# Passes over the unlabelled statistics for each of the two classifiers, at most.
PASSES = 15
RIDGE = 1e-3

# The sum over all unlabelled rows of a function that turns a block of them into one vector.
Total = Callable[[Callable[[np.ndarray], np.ndarray]], np.ndarray]


@dataclass
class Classifier:
    """A logistic model over standardised statistics and their products."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def inputs(self, rows: np.ndarray) -> np.ndarray:
        x = np.clip((rows - self.centre) / self.spread, -4, 4)
        i, j = np.triu_indices(x.shape[1])
        return np.hstack([np.ones((len(x), 1)), x, x[:, i] * x[:, j] / 4])

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability that each row is positive."""
        return _sigmoid(self.inputs(rows) @ self.weights)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -35, 35)))


def _minimise(total: Total, model: Classifier, positive: np.ndarray, prior: float | None) -> np.ndarray:
    """Weights of the least risk, by Newton's method; a step that raises the risk is halved.

    Without ``prior`` positives are told from unlabelled rows, both weighing the same.
    With it the risk is the unbiased one, and a step that takes its negative part below zero is halved too.
    """
    p = model.inputs(positive)
    width = p.shape[1]
    ridge = RIDGE * np.diag(np.r_[0.0, np.ones(width - 1)])

    def sums(w):
        def of_rows(rows):
            u = model.inputs(rows)
            z = u @ w
            s = _sigmoid(z)
            return np.concatenate([[len(u), np.logaddexp(0, z).sum()], s @ u, ((u * (s * (1 - s))[:, None]).T @ u).ravel()])

        found = total(of_rows)
        return found[1:] / found[0]

    kept, least, step = np.zeros(width), np.inf, np.zeros(width)
    for _ in range(PASSES):
        w = kept - step
        found, zp = sums(w), p @ w
        loss, slope, curve = found[0], found[1 : 1 + width], found[1 + width :].reshape(width, width)
        if prior is None:
            sp = _sigmoid(zp)
            risk, allowed = loss + np.logaddexp(0, -zp).mean(), True
            slope = slope - (1 - sp) @ p / len(p)
            curve = curve + (p * (sp * (1 - sp))[:, None]).T @ p / len(p)
        else:
            risk, allowed = loss - prior * zp.mean(), loss >= prior * np.logaddexp(0, zp).mean()
            slope = slope - prior * p.mean(axis=0)
        risk += w @ ridge @ w / 2
        if not allowed or risk > least:
            step = step / 2
            continue
        kept, least = w, risk
        slope = slope + ridge @ w
        step = np.linalg.solve(curve + ridge + 1e-9 * np.eye(width), slope)
        if slope @ step < 1e-6:
            break
    return kept


def estimate_prior(positive: np.ndarray, share_above: Callable[[np.ndarray], np.ndarray], least_share: float = 0.8) -> float:
    """The share of positives among unlabelled rows, from thresholds that keep ``least_share`` of the ``positive`` scores.

    ``share_above`` gives the share of unlabelled scores from each threshold on.
    """
    thresholds = np.quantile(positive, np.linspace(0, 1 - least_share, 101))
    above_p = 1 - np.searchsorted(np.sort(positive), thresholds) / len(positive)
    return float(np.clip((share_above(thresholds) / above_p).min(), 0.01, 0.99))


def fit_from_sums(positive: np.ndarray, total: Total) -> Classifier:
    """Estimate the prior, then minimise the non-negative risk, from ``positive`` rows and sums over unlabelled ones."""
    width = positive.shape[1]
    model = Classifier(np.zeros(width), np.ones(width), np.zeros(1 + width + width * (width + 1) // 2), 0.5)
    moments = total(lambda rows: np.concatenate([[len(rows)], rows.sum(axis=0), (rows**2).sum(axis=0)])) if len(positive) else []
    if not len(moments) or not moments[0]:
        return model
    count, model.centre = moments[0], moments[1 : 1 + width] / moments[0]
    model.spread = np.sqrt(np.maximum(moments[1 + width :] / count - model.centre**2, 0)) + 1e-6
    first = _minimise(total, model, positive, None)

    def share_above(thresholds):
        return total(lambda rows: len(rows) - np.searchsorted(np.sort(model.inputs(rows) @ first), thresholds).astype(float)) / count

    model.prior = estimate_prior(model.inputs(positive) @ first, share_above)
    model.weights = _minimise(total, model, positive, model.prior)
    return model


def fit(positive: np.ndarray, unlabelled: np.ndarray) -> Classifier:
    """The same from rows in memory."""
    return fit_from_sums(positive, lambda of_rows: of_rows(unlabelled))


def fit_quality(docs: DataFrame, trusted: DataFrame, positive_rows: int = POSITIVE_ROWS) -> Classifier:
    """Fit on the documents named in ``trusted`` (``doc_id``), ``positive_rows`` of them at most, and on all documents as unlabelled ones."""
    positive, _ = sampled_features(docs, trusted.select("doc_id", F.lit(1).alias("mark")), positive_rows)
    with work_scope(docs.sparkSession):
        texts = docs.select(F.col("text").alias("__text"))
        rows = materialize(map_batches(texts, lambda b: [list(feature_rows(b.column(0).to_pylist()))], "features array<double>"))

        def total(of_rows):
            def summed(batch):
                found = of_rows(batch.column(0).flatten().to_numpy().reshape(-1, len(FEATURES)))
                return [np.arange(len(found)), found]

            sums = map_batches(rows, summed, "place int, value double", rows=10_000).groupBy("place").agg(F.sum("value").alias("value"))
            return np.array([r["value"] for r in sorted(sums.collect())])

        return fit_from_sums(positive, total)


def score(docs: DataFrame, model: Classifier, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher is better) of every document.

    Null and empty texts get the score of a text without words; repeated rows
    and null keys are scored like any other; an empty table gives an empty
    result; other columns are left out. Without trusted positives every score
    is 0.5.
    """
    rows = docs.select(F.col(key), F.col(text).alias("__text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_batches(
        rows,
        lambda b: [b.column(0), shared.value.scores(feature_rows(b.column(1).to_pylist()))],
        f"`{key}` {rows.schema[0].dataType.simpleString()}, score double",
    )
