"""Merkle manifests against a tree built in plain Python, on small rows made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from reelhouse.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, node string, steps string"


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row):
    return _sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _climb(nodes):
    """The top of a run-of-three tree, and each leaf's proof as the digests beside its path, left and right."""
    proofs, of = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, above_of = [], []
        for at in range(0, len(nodes), 3):
            run = nodes[at : at + 3]
            for i in range(len(run)):
                for leaf in of[at + i]:
                    proofs[leaf].append(("".join(run[:i]), "".join(run[i + 1 :])))
            above.append(_sha("".join(run)))
            above_of.append(sum(of[at : at + 3], []))
        nodes, of = above, above_of
    return nodes[0], proofs


def _expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    tops = []
    for name in names:
        leaves = sorted((r[0] is not None, r[0] or 0, _leaf(r)) for r in groups[name])
        tops.append((leaves, *_climb([leaf for _, _, leaf in leaves])))
    root, up = _climb([top for _, top, _ in tops])
    return sorted(
        ((key if known else None), leaf, top, root, proof + up[g])
        for g, (leaves, top, proofs) in enumerate(tops)
        for (known, key, leaf), proof in zip(leaves, proofs)
    )


def _rows(n, sources):
    pick = random.Random(5)
    return [(i * 7 % 4001, pick.choice(sources), pick.choice(["en", None]), i if i % 9 else None, pick.choice([None, "", "é\n日本", f"line {i}\nmore"])) for i in range(n)]


@pytest.mark.parametrize(
    "rows",
    [
        _rows(1, ["a"]),
        _rows(2, [None]),
        _rows(60, ["b", "a", None, "", "é", "B"]),
        # One source of more than a block of nodes, and more sources than one run.
        _rows(2300, ["hot"] * 8 + [f"s{i}" for i in range(40)]),
    ],
)
def test_proofs_match_a_plain_tree(spark, rows):
    docs = spark.createDataFrame([(*r, "extra", "extra") for r in rows], SCHEMA).repartition(3)
    found = manifest.manifest(docs).collect()
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.steps]) for r in found) == _expected(rows)
    assert all(r.verified and r.folded_root == r.root for r in found)


def test_repeated_rows_and_missing_ids_are_leaves(spark):
    rows = [(1, "a", None, 3, "x"), (1, "a", None, 3, "x"), (1, "a", None, 3, "y"), (None, "a", None, None, None), (None, None, None, None, None)]
    docs = spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA)
    found = sorted(((r.doc_id, r.leaf) for r in manifest.manifest(docs).collect()), key=str)
    assert found == sorted(((r[0], _leaf(r)) for r in rows), key=str)
    assert manifest.manifest(docs.limit(0)).count() == 0


def test_changed_text_leads_to_another_root(spark):
    rows = _rows(50, ["a", "b"])
    docs = spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA)
    lines = {r[0]: r[4] for r in rows}
    found = manifest.manifest(docs, F.replace("text", F.lit("\n"), F.lit(""))).select("*", manifest.proof_digest("steps").alias("proof")).collect()
    for r in found:
        assert r.verified == ("\n" not in (lines[r.doc_id] or "")) == (r.folded_root == r.root)
        assert r.proof == _sha("".join(left + right for left, right in r.steps))
