"""Benchmark hits against a search for every window, on texts made up for the tests and on whole tables."""

import hashlib
import os
import random
import re

import pyarrow.parquet as pq
import pytest

from reelhouse.llm import decontamination, queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def _expected(docs, items):
    windows = {}
    for item, text in items:
        w = _words(text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            windows.setdefault(tuple(w[i : i + n]), set()).add(item)
    lengths = {len(w) for w in windows}
    out = []
    for doc, text in docs:
        w, hits, found = _words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if (at := windows.get(tuple(w[i : i + n]))) is not None:
                    hits.update(range(i, i + n))
                    found |= at
        out.append((doc, len(w), sorted(hits), sorted(str(i) for i in found if i is not None)))
    return sorted(out, key=str)


def _rows(found):
    return sorted(((r.doc_id, r.n_words, sorted(r.hits), r["items"]) for r in found.collect()), key=str)


def test_hits_match_a_search_for_every_window(spark):
    pick = random.Random(4)
    prose = lambda n: " ".join(pick.choice(["the", "of", "In", "ÉTÉ", "été", "日本", "x1", "far,", "so-so", "A.B"]) for _ in range(n))
    items = [(i, prose(n)) for i, n in enumerate([30, 12, 11, 10, 9, 6, 5, 3, 2, 40])]
    items += [(10, items[0][1].upper()), (11, None), (12, "..."), (None, items[1][1]), (13, "go " * 25), (13, "rare words stand here twice over")]
    docs = [(i, prose(3) + " " + (items[i % 10][1] if i % 3 else "") + "\n" + prose(i)) for i in range(40)]
    docs += [(50, None), (51, ""), (52, "Go, " * 60), (53, " ".join(items[0][1].split()[4:15])), (54, " ".join(items[9][1].split()[:9])), (5, docs[5][1]), (5, "x1"), (None, docs[8][1])]
    table = spark.createDataFrame([(*d, "extra", 1) for d in docs], "doc_id long, text string, words string, item long").repartition(3)
    bench = spark.createDataFrame([(*i, "extra") for i in items], "item_id long, text string, words string")
    assert _rows(decontamination.find_benchmark_text(table, bench)) == _expected(docs, items)
    # Without the items of one to three words, which occur almost everywhere.
    long = [i for i in items if len(_words(i[1])) > 5]
    assert _rows(decontamination.find_benchmark_text(table, bench.where("length(text) > 24"))) == _expected(docs, [i for i in long if len(i[1]) > 24])
    assert _rows(decontamination.find_benchmark_text(table, bench.limit(0))) == _expected(docs, [])
    assert decontamination.find_benchmark_text(table.limit(0), bench).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hits_of_whole_tables(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    docs, items = (
        [tuple(r.values()) for r in pq.read_table(f"{folder}/{name}.parquet", columns=columns).to_pylist()]
        for name, columns in (("documents", ["doc_id", "text"]), ("benchmark", ["item_id", "text"]))
    )
    found = sorted((tuple(r) for r in queries.document_benchmark_hits(spark, folder).collect()), key=str)
    want = [
        (doc, n, len(hits), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), bool(hits)) for doc, n, hits, ids in _expected(docs, items)
    ]
    assert found == sorted(want, key=str)
    assert any(r[5] for r in found)


def test_words_are_parted_by_every_other_ascii_character_without_a_regular_expression(spark):
    texts = [f"Ab{chr(c)}yZ{chr(c)}" for c in (*range(128), 0x80, 0xC9, 0x2003, 0x1F600)] + ["", " ", None]
    words = decontamination.words_of("text")
    assert "regexp" not in str(words)
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", words.alias("words")).collect()
    assert [r["words"] for r in found] == [_words(r["text"]) for r in found]
