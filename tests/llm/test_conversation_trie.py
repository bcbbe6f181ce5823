"""The conversation trie against a dictionary of prefixes, on short chats made up for the tests."""

import hashlib
import random

import pytest

from reelhouse.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, path string, turns string"


def _chats(n, seed=2):
    """Made-up chats over few texts, so that many start alike; some repeat a whole chat."""
    pick = random.Random(seed)
    texts, chats = ["hi", "", None, "é日本", "what now", "fine"], {}
    for c in range(n):
        if c % 5 == 4:
            chats[c - 3] = list(chats[0])
        chats[c * 3] = [(pick.choice(["user", None]), pick.choice(texts[: 1 + d % 6])) for d in range(pick.randrange(1, 7))]
    return chats


def _expected(chats):
    nodes = {}
    for c, turns in chats.items():
        turns = [(r or "", t or "") for r, t in turns]
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), set()).add(c)
    out = []
    for path, members in nodes.items():
        below = [p for p in nodes if p[: len(path)] == path]
        ends = sorted(c for c in members if len(chats[c]) == len(path))
        out.append((
            min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members),
            sum(len(p) == len(path) + 1 for p in below),
            sum(not any(len(q) == len(p) + 1 and q[:-1] == p for q in below) for p in below),
            sum((len(nodes[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return sorted(out, key=str)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _frame(spark, chats):
    rows = [(c, None if d == 0 else d, r, t, "extra", "extra") for c, turns in chats.items() for d, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize("run", [trie.RUN_PATHS, 9])
def test_nodes_match_a_dictionary_of_prefixes(spark, monkeypatch, run):
    # Short runs make several rounds of merging.
    monkeypatch.setattr(trie, "IDS_TOGETHER", 16)
    chats = _chats(150)
    assert _rows(trie.prefix_trie(trie.turn_lists(_frame(spark, chats)), run)) == _expected(chats)


def test_odd_conversations(spark):
    lists = trie.turn_lists(spark.createDataFrame([(None, 1, "user", "x", "", ""), (3, 1, "b", "y", "", ""), (3, 1, "a", "z", "", ""), (3, 1, "a", "z", "", "")], SCHEMA))
    assert _rows(trie.prefix_trie(lists)) == _expected({3: [("a", "z"), ("a", "z"), ("b", "y")]})
    turnless = spark.createDataFrame([(5, []), (9, [])], "conv_id long, turns array<string>")
    assert _rows(trie.prefix_trie(turnless)) == _expected({5: [], 9: []})
    assert trie.prefix_trie(turnless.limit(0)).count() == 0


def test_one_long_conversation_and_many_copies(spark):
    # Made-up turns: one chat of 3,000 of them, and 500 copies of another.
    chats = {c: [("user", "same"), ("user", "again")] for c in range(500)}
    long = {1000: [("user", "same")] + [("user", f"turn {i}") for i in range(3000)]}
    found = {(r.conv_id, r.depth): r for r in trie.prefix_trie(trie.turn_lists(_frame(spark, chats | long))).collect()}
    assert len(found) == 3003 and found[0, 0].n_convs == 501 and found[0, 0].n_leaves == 2
    assert found[0, 0].saved_tokens == 500 * 4 + 499 * 5 and found[1000, 3001].parent_conv_id == 1000
    assert found[0, 2].ends_sha256 == hashlib.sha256(",".join(map(str, range(500))).encode()).hexdigest()
