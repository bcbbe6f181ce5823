"""Output shards of a mix, on documents made up for the test."""

import collections

import pytest

from reelhouse.llm import mixing


def test_every_shard_keeps_the_proportions(spark):
    rows = [(i, ["a", "b", None][min(i % 7, 2)], 5 + i % 11) for i in range(30_000)] + [(-1, "a", 0), (-2, "b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    words, targets = collections.Counter(), {}
    for r in mixing.mix(docs, docs["size"]).collect():
        assert len(r["shards"]) == r["copies"] and r["shards"] == sorted(r["shards"])
        targets[r["source"]] = r["target"]
        for shard in r["shards"]:
            words[r["source"], shard] += r["size"]
    assert {shard for _, shard in words} == set(range(mixing.SHARDS))
    for (source, _), n in words.items():
        assert n == pytest.approx(targets[source] / mixing.SHARDS, abs=20)
