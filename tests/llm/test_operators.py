"""Corpus operators against brute-force versions, on small rows made up for the tests.

The rows hold nulls, empty and repeated texts, repeated rows and extra columns.
"""

import collections
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from reelhouse.llm import (
    components,
    fingerprints,
    mixing,
    near_duplicates,
    packing,
    page_text,
    quality_classifier,
    quality_rules,
    repeated_passages,
    token_counts,
    toxicity,
)
from reelhouse.llm.statistics import COUNTS, describe
from reelhouse.llm.tokens import Encoder, tokenizer_path

SCHEMA = "doc_id long, text string, source string, score string, kept string"


def _texts():
    pick = random.Random(3)
    words = ["alpha", "beta", "Gamma,", "delta.", "éta", "zeta", "eta", "theta", "iota", "kappa", "日本"] + [f"w{i}" for i in range(300)]
    prose = lambda n: " ".join(pick.choice(words) for _ in range(n))
    base, passage = prose(150), prose(120)
    edited = base.split(" ")
    edited[70] = "changed"
    return [
        None, "", " \n\t", "one", "one two", base, base, base + " more", " ".join(edited), prose(90) + passage + prose(40),
        passage + " " + prose(80), "ab " * 400, prose(3000), "<|endoftext|> x  <|endoftext|>", " " * 3000 + "end", prose(60), "a\n\na\nb\n",
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "b", "a"][i % 3], "extra", "extra") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd(docs):
    """The same rows with one repeated and one without an id."""
    return docs.unionByName(docs.where("doc_id = 5")).unionByName(docs.where("doc_id = 9").withColumn("doc_id", F.lit(None).cast("long")))


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_all_pairs(docs, odd, nothing):
    sets = {}
    for i, t in enumerate(_texts()):
        w = (t or "").split()
        w = [x.translate({c: c + 32 for c in range(65, 91)}) for x in w]
        sets[i] = {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = {r[0]: tuple(r[1:]) for r in near_duplicates.near_duplicates(docs, 3, 85).collect()}
    assert found == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}
    assert near_duplicates.near_duplicates(odd, 3, 85).count() == odd.count()
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_large_families_are_compared_in_blocks(docs, monkeypatch):
    expected = sorted(map(tuple, near_duplicates.near_duplicates(docs, 3, 85).collect()))
    monkeypatch.setattr(near_duplicates, "BLOCK", 1)
    assert sorted(map(tuple, near_duplicates.near_duplicates(docs, 3, 85).collect())) == expected


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    found = dict(map(tuple, components.components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 130)}


def _repeats(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        out.append(bytes(b for b, g in zip(d, gone) if not g))
    return out


@pytest.mark.parametrize("block", [2_000, 1])
def test_repeated_passages_match_every_window(docs, nothing, monkeypatch, block):
    monkeypatch.setattr(repeated_passages, "BLOCK", block)
    found = repeated_passages.remove_repeats(docs, 100).orderBy("doc_id").collect()
    assert [bytes(r["kept"]) for r in found] == _repeats(_texts(), 100)
    for r in found:
        size = len((r["text"] or "").encode())
        assert sum(s["end"] - s["start"] for s in r["removed"]) == size - len(r["kept"])
    assert repeated_passages.remove_repeats(nothing).count() == 0


def test_pipeline_removes_passages_of_fifty_short_words(spark):
    """Made-up words: runs of 51 and of 49 words in two documents each, and 400 bytes without spaces."""
    passage, short = [" ".join(f"{c}{i}" for i in range(n)) for c, n in (("p", 51), ("q", 49))]
    unspaced = "".join(chr(0x4E00 + i * 7) for i in range(140))
    own = lambda n: " ".join(f"own{n}x{i}" for i in range(60))
    texts = [f"{own(i)} {p} {own(i + 9)}" for i, p in enumerate((passage, passage.replace(" ", "\n"), short, short, f"甲{unspaced}", f"乙乙{unspaced}"))] + ["short", ""]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    kept = [r["text"] for r in corpus_pipeline.drop_repeated_passages(spark, docs, "").orderBy("doc_id").collect()]
    gone = [passage, passage.replace(" ", "\n"), "", "", unspaced + " own1", unspaced + " own1", "", ""]
    assert len(passage) < 400 and kept == [t.replace(g, "") if g else t for t, g in zip(texts, gone)]


def test_repeated_words_match_every_window(docs):
    """Every run of 20 words that occurs twice goes, and nothing else where no 10,000 bytes are equal."""
    data = [(t or "").split() for t in _texts()]
    seen = collections.Counter(tuple(d[i : i + 20]) for d in data for i in range(len(d) - 19))
    expected = []
    for d in data:
        gone = {i + k for i in range(len(d) - 19) if seen[tuple(d[i : i + 20])] > 1 for k in range(20)}
        expected.append([w for i, w in enumerate(d) if i not in gone])
    for block in (2_000, 1):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(repeated_passages, "BLOCK", block)
            found = repeated_passages.remove_repeats(docs, 10_000, True, words=20).orderBy("doc_id").collect()
        assert [r["kept"].split() for r in found] == expected


def test_tokens_are_those_of_the_tokenizer(docs, odd, nothing, tmp_path):
    full = Tokenizer.from_file(tokenizer_path())
    expected = {i: full.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(_texts())}
    encoder, cache = Encoder.from_file(tokenizer_path()), str(tmp_path / "cache")
    for _ in range(2):  # the second call finds every count in the cache
        counted = token_counts.count_tokens(odd, encoder, cache)
        assert counted.count() == odd.count()
        assert {r[0]: r[1] for r in counted.where("doc_id is not null").select("doc_id", "n_tokens").collect()} == {i: len(t) for i, t in expected.items()}
        stored = token_counts.read_cache(docs.sparkSession, cache).count()
        assert stored == len({t or "" for t in _texts()})
    pieces = packing.pack_documents(docs, encoder).collect()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
    for i, ids in expected.items():
        ids, at = np.array([*ids, 1], dtype="<u4"), 0
        for p in sorted(by_doc[i], key=lambda p: p["start"]):
            assert (p["start"], p["doc_tokens"]) == (at, len(ids))
            assert p["ids_crc32"] == zlib.crc32(ids[at : at + p["length"]].tobytes())
            at += p["length"]
        assert at == len(ids)
    for members in by_sequence.values():
        at = 0
        for p in sorted(members, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= packing.WINDOW
    assert packing.pack_documents(nothing, encoder).count() == 0


def test_packing_leaves_little_room():
    lengths = np.random.default_rng(1).integers(1, 513, 4_000)
    window = packing.pack(lengths, 2048)
    sums = np.bincount(window, lengths)
    assert sums.max() <= 2048 and sums.mean() > 0.99 * 2048


def test_mix_meets_targets(docs, odd, nothing):
    rows = [r.asDict() for r in mixing.mix(odd).collect()]
    assert len(rows) == odd.count()
    sources = collections.defaultdict(list)
    for r in rows:
        assert r["size"] == len((r["text"] or "").split()) and r["taken"] <= 3 * r["size"]
        sources[r["source"]].append(r)
    for own in sources.values():
        assert own[0]["source_size"] == sum(r["size"] for r in own)
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 2
    assert sum(own[0]["target"] for own in sources.values()) == pytest.approx(sum(r["size"] for r in rows))
    key = lambda r: (str(r["doc_id"]), r["taken"])
    assert sorted(map(key, rows)) == sorted(map(key, (r.asDict() for r in mixing.mix(odd.repartition(5)).collect())))
    assert mixing.mix(nothing).count() == 0


def test_highest_quotients_win_blocks(spark):
    votes = {1: 53.0, 2: 24.0, 3: 23.0, 4: 0.0}
    won = collections.Counter()
    for _ in range(8):
        won[max(votes, key=lambda p: (votes[p] / (2 * won[p] + 1), -p))] += 1
    quotas = mixing.shard_quotas(spark.createDataFrame(list(votes.items()), "place int, target double"), 2, 4).collect()
    total = collections.Counter()
    for r in quotas:
        total[r["place"]] += r["quota"]
    assert total == won and sum(r["quota"] for r in quotas if r["shard"] == 0) == 4


def test_small_sources_keep_their_part_of_a_large_mix(spark):
    rows = [(i, "large", 100_000_000) for i in range(50)] + [(100 + i, f"small{i}", 40 + i) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    for r in mixing.mix(docs, F.col("size")).where("source != 'large'").collect():
        assert r["target"] > 0 and abs(r["taken"] - r["target"]) <= 2


def test_fingerprints_estimate_set_sizes(docs, odd, nothing):
    rows = {r["doc_id"]: r for r in fingerprints.compare_with_edits(docs).collect()}
    texts = _texts()
    assert rows[5]["fingerprint"] == rows[6]["fingerprint"] and rows[0]["fingerprint"] == ""
    assert rows[6]["near_next"] == 1.0 and rows[15]["near_next"] == 0.0
    words = texts[5].split(" ")
    shingles = lambda t: {tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)}
    part = len(texts[5]) // 3
    changed = texts[5][: len(texts[5]) - part] + (texts[4] or "")[:part]
    a, b = shingles(" ".join(words)), shingles(changed)
    assert abs(rows[5]["near_edited"] - len(a & b) / len(a | b)) < 0.15
    assert fingerprints.compare_with_edits(odd).count() == odd.count()
    assert fingerprints.compare_with_edits(nothing).count() == 0
    long = docs.where("doc_id = 12").select(fingerprints.sketch("text").alias("a")).select(fingerprints.distinct_shingles("a"))
    assert long.first()[0] == pytest.approx(2996, rel=0.3)


def test_text_counts(docs, nothing):
    counts = dict(zip(COUNTS, describe("a b# c\n\na b# c\nx é")[0]))
    assert counts == {"n_words": 8, "word_chars": 10, "n_symbols": 2, "n_dup_lines": 1, "n_repeat_words": 6}
    marks = docs.select("doc_id", (F.col("doc_id") % 2).alias("mark"))
    judged = quality_rules.judge(docs, quality_rules.fit_quality(docs, marks)).collect()
    assert len(judged) == docs.count() and all(r["base_failed"] for r in judged if r["n_words"] < 50)
    assert quality_rules.judge(nothing, quality_rules.fit_quality(nothing, marks)).count() == 0


def test_trees_learn_and_keep_constraints():
    r = np.random.default_rng(2)
    x = r.random((2_000, 3))
    y = ((x[:, 0] < 0.5) ^ (r.random(2_000) < 0.05)).astype(int)
    model = quality_rules.fit_trees(x[:1_500], y[:1_500], np.array([-1, 0, 1]))
    assert ((model.scores(x[1_500:]) > 0.5) == y[1_500:]).mean() > 0.9
    line = np.tile([0.5, 0.5, 0.5], (50, 1))
    for column, sign in ((0, -1), (2, 1)):
        rows = line.copy()
        rows[:, column] = np.linspace(0, 1, 50)
        assert (sign * np.diff(model.scores(rows)) >= -1e-12).all()


def test_positives_and_unlabelled_rows_are_enough():
    r = np.random.default_rng(4)
    good, bad = r.normal(0, 1, (3_000, 2)), r.normal(4, 1, (600, 2))
    model = quality_classifier.fit(good[:1_000], np.vstack([good[1_000:], bad[:500]]))
    assert model.prior == pytest.approx(0.8, abs=0.08)
    assert (model.scores(good) >= 0.7).mean() > 0.95 and (model.scores(bad) < 0.7).mean() > 0.95


def test_toxic_words_are_learnt(spark, nothing):
    pick = random.Random(5)
    letters = "abcdefghij"
    word = lambda: "".join(pick.choice(letters) for _ in range(3))
    rows = []
    for i in range(600):
        text = [word() for _ in range(pick.randint(20, 300))]
        if i % 5 == 0:  # "zonk" and "quux" stand for insults
            for _ in range(3):
                text[pick.randrange(len(text))] = pick.choice(["zonk", "quux"])
        rows.append((i, " ".join(text), "s", "x", "x"))
    docs = spark.createDataFrame([*rows, (600, None, "s", "x", "x"), (601, "", "s", "x", "x")], SCHEMA)
    marks = docs.where("doc_id < 400").select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("mark"))
    scored = toxicity.score(docs, toxicity.fit(docs, marks)).collect()
    right = [(r["score"] >= 0.7) == (r["doc_id"] % 5 == 0) for r in scored if 400 <= r["doc_id"] < 600]
    assert sum(right) / len(right) > 0.95 and all(r["score"] < 0.7 for r in scored if r["doc_id"] >= 600)
    assert toxicity.score(nothing, toxicity.fit(nothing, marks)).count() == 0


def test_toxic_words_count_when_rare_or_inflected(spark, monkeypatch):
    """Made-up words; "zonk" and "quux" stand for insults. Counts that are not held are joined, with the same scores."""
    pick = random.Random(8)
    word = lambda: "".join(pick.choice("abcdefghij") for _ in range(3))
    text = lambda *insults: " ".join([*(word() for _ in range(60)), *insults, word()])
    rows = [(i, text(*[["zonk", "quux"][i % 2]] * 2) if i % 5 == 0 else text()) for i in range(300)]
    rows += [(300, text("rarely", "rarely")), (301, text("rarely"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    marks = docs.select("doc_id", ((F.col("doc_id") % 5 == 0) | (F.col("doc_id") > 299)).cast("int").alias("mark"))
    new = spark.createDataFrame([(0, text("zonks", "quuxed")), (1, text("zonking", "zonked")), (2, text()), (3, None)], "doc_id long, text string")
    model = toxicity.fit(docs, marks)
    scores = [r["score"] for r in toxicity.score(new, model).orderBy("doc_id").collect()]
    assert min(scores[:2]) >= 0.7 > max(scores[2:])
    assert model.features(["rarely"])[0, 0] > 0.5
    monkeypatch.setattr(toxicity, "HELD", 200)
    joined = toxicity.fit(docs, marks)
    assert joined.rest is not None and len(joined.keys) <= 200
    assert [r["score"] for r in toxicity.score(new, joined).orderBy("doc_id").collect()] == pytest.approx(scores)


def test_main_text_of_pages(spark):
    page = """<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body class="has-sidebar">
    <header><p>Site name</p></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
    <div id="content"><div class="post"><h2>A &amp; B</h2><p>First, long   enough&nbsp;text,<br>with <a href="x">one link</a>.
    <p>Second one, also with some words, and more.<ul><li>point</ul><div class="advert">Buy</div></div>
    <div class="comments"><p>Reader, says, a, lot, of, things, here, today.</p></div></div>
    <form><p>Your mail</p></form><aside>Side</aside><footer>&copy; us</footer></body></html>"""
    expected = "A & B\n\nFirst, long enough text, with one link.\n\nSecond one, also with some words, and more.\n\npoint"
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p"), (5, "plain, text")], "page_id long, html string")
    assert [r["text"] for r in page_text.extract(rows).orderBy("page_id").collect()] == [expected, "", "", "", "plain, text"]


@pytest.mark.parametrize(
    "wrapper", ["form", "form action='/x'", "div class='content has-sidebar'", "div id='page' class='no-comments'", "div class='widget'"]
)
@pytest.mark.parametrize("inner", ["article", "div"])
def test_wrappers_keep_their_article(wrapper, inner):
    body = "<p>First paragraph, with enough words, to count.</p><p>Second one, also long enough, to count.</p>"
    page = f"<body><nav>Home</nav><{wrapper}><input name=q><button>Go</button><{inner}>{body}</{inner}><aside>Side</aside></{wrapper.split()[0]}><footer>us</footer></body>"
    assert page_text.main_text(page) == "First paragraph, with enough words, to count.\n\nSecond one, also long enough, to count."


def test_long_comments_stay_out():
    page = "<div class='post'><p>The article, in short, is this text.</p></div><div id='comments'>" + "<p>A reader, says things.</p>" * 6 + "</div>"
    assert page_text.main_text(page) == "The article, in short, is this text."


def test_repeats_beside_columns_of_any_name(docs, nothing):
    names = {"score": "row", "source": "anchor", "kept": "span"}
    found = repeated_passages.remove_repeats(docs.withColumnsRenamed(names), as_text=True, words=50)
    assert found.columns == ["doc_id", "text", "anchor", "row", "span", "removed", "kept"]
    assert found.where("row = 'extra'").count() == docs.count()
