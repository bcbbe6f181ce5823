"""The quality classifier on texts made up for the test."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import quality_classifier
from reelhouse.llm.statistics import feature_rows

SCHEMA = "doc_id long, text string, score string, features string"


def _text(good, pick):
    words = ["".join(pick.choice("abcdefghijklm") for _ in range(pick.randint(2, 9))) for _ in range(pick.randint(60, 200))]
    if good:
        return ", ".join(" ".join(words[i : i + 9]) for i in range(0, len(words), 9)) + "."
    return " ".join(pick.choice(words[:12]).upper() + pick.choice(["!", "$$", "#1"]) for _ in words)


@pytest.fixture(scope="module")
def docs(spark):
    pick = random.Random(6)
    rows = [(i, _text(i % 4 != 0, pick), "x", "x") for i in range(800)]
    return spark.createDataFrame([*rows, (800, None, None, None), (801, "", "x", "x"), (None, "a b", "x", "x"), rows[1]], SCHEMA).repartition(5)


def test_good_texts_are_told_from_the_rest(docs):
    trusted = docs.where("doc_id < 400 and doc_id % 4 != 0").select("doc_id")
    model = quality_classifier.fit_quality(docs, trusted)
    assert model.prior == pytest.approx(0.75, abs=0.08)
    scored = quality_classifier.score(docs, model).collect()
    assert len(scored) == docs.count() and all(0 <= r["score"] <= 1 for r in scored)
    right = [(r["score"] >= 0.7) == (r["doc_id"] % 4 != 0) for r in scored if r["doc_id"] is not None and 400 <= r["doc_id"] < 800]
    assert sum(right) / len(right) > 0.95


def test_sums_over_partitions_equal_rows_in_memory(docs):
    trusted = docs.where("doc_id < 400 and doc_id % 4 != 0").select("doc_id")
    rows = feature_rows([r["text"] for r in docs.select("text").collect()])
    marked = docs.join(trusted.distinct(), "doc_id").orderBy("doc_id").select("text").collect()
    here = quality_classifier.fit(feature_rows([r["text"] for r in marked]), rows)
    there = quality_classifier.fit_quality(docs, trusted.distinct())
    assert there.prior == pytest.approx(here.prior, abs=1e-6)
    assert there.scores(rows) == pytest.approx(here.scores(rows), abs=1e-4)


def test_without_documents_or_positives(docs):
    nothing = docs.where(F.lit(False))
    assert quality_classifier.score(nothing, quality_classifier.fit_quality(nothing, docs.select("doc_id"))).count() == 0
    scores = quality_classifier.score(docs, quality_classifier.fit_quality(docs, nothing.select("doc_id"))).select("score").distinct().collect()
    assert np.allclose([r[0] for r in scores], 0.5)
