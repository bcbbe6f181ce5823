"""The prefix trie of conversations: which of them start alike, and what sharing those starts saves.

A node stands for a sequence of first turns, and its members are the
conversations that begin with it. A model that keeps its state after a prefix
reads the node's last text once instead of once per member.

A turn becomes a digest and the length of its text, so a conversation is a short
binary path. Equal paths are counted before anything else. The distinct ones are
sorted and dealt out in ranges, and each range is built up in runs: the turns of a
run are numbered in a dictionary, a ternary search tree takes the paths middle
first, which keeps it balanced, and one walk over its nodes from the last to the
first adds up members, leaves and savings. Only the nodes on a run's first and
last path can continue in the run beside it. They go on as two rows a run, which
are merged by the same steps until a single run is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelhouse.session import shuffle_partitions
from reelhouse.sources.work import materialize

# A turn in a path: 16 bytes of its digest and 8 of its text's length.
TURN_BYTES = 24
# Paths, and turns in them, that one search tree takes.
RUN_PATHS = 10_000
RUN_TURNS = 250_000
# Ids written into one piece of a path's list of ends.
IDS_TOGETHER = 4_096

_COUNTS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
_HELD = pa.struct([(name, pa.int64()) for name in ("members", "least", "leaves", "saved", "children")] + [("ends", pa.string())])
_NODES = pa.schema(
    [(name, pa.int64()) for name in _COUNTS]
    + [("ends_sha256", pa.string()), ("key", pa.binary()), ("parent_key", pa.binary()), ("path", pa.binary()), ("held", pa.list_(_HELD))]
)
_NO_ENDS = hashlib.sha256().hexdigest()


def turn_lists(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``, the conversation's turns in order, each as hexadecimal text.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. A null turn comes
    first; a null role or text is empty; turns with one number are ordered by role
    and text. Rows without a ``conv_id`` belong to no conversation.
    """
    known = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    content = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    coded = F.concat(F.left(content, F.lit(32)), F.lpad(F.hex(F.octet_length("text")), 16, "0"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    return (
        known.select("conv_id", F.row_number().over(order).alias("place"), coded.alias("coded"))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("place", "coded"))).alias("turns"))
        .select("conv_id", F.transform("turns", lambda t: t["coded"]).alias("turns"))
    )


class _SearchTree:
    """A ternary search tree over numbered turns; node 0 is the root, and a node comes after its parent."""

    def __init__(self, codes: dict[bytes, int]):
        self.codes = codes
        self.turn, self.low, self.high, self.first, self.parent = [-1], [0], [0], [0], [0]
        self.members, self.least, self.leaves, self.saved, self.children, self.ends = [0], [None], [0], [0], [0], [None]

    def _node(self, turn: int, parent: int) -> int:
        for column, value in (
            (self.turn, turn), (self.low, 0), (self.high, 0), (self.first, 0), (self.parent, parent),
            (self.members, 0), (self.least, None), (self.leaves, 0), (self.saved, 0), (self.children, 0), (self.ends, None),
        ):
            column.append(value)
        return len(self.turn) - 1

    def walk(self, path: bytes) -> list[int]:
        """The nodes of a path from the root on; those it lacks are added."""
        nodes = [0]
        for at in range(0, len(path), TURN_BYTES):
            turn, parent = self.codes[path[at : at + TURN_BYTES]], nodes[-1]
            branch, came_from = self.first, parent
            node = branch[came_from]
            while node and self.turn[node] != turn:
                branch, came_from = (self.low if turn < self.turn[node] else self.high), node
                node = branch[came_from]
            if not node:
                node = branch[came_from] = self._node(turn, parent)
            nodes.append(node)
        return nodes

    def add(self, node: int, members, least, leaves, saved, children, ends) -> None:
        self.members[node] += members
        if least is not None and (self.least[node] is None or least < self.least[node]):
            self.least[node] = least
        self.leaves[node] += leaves
        self.saved[node] += saved
        self.children[node] += children
        self.ends[node] = ends or self.ends[node]

    def held(self, node: int) -> tuple:
        return self.members[node], self.least[node], self.leaves[node], self.saved[node], self.children[node], self.ends[node]


def _middle_first(n: int) -> Iterator[int]:
    """0 to n - 1, the middle of every range before its halves."""
    ranges = [(0, n)]
    while ranges:
        low, high = ranges.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


def _run(paths: list[tuple[bytes, list]], whole: bool, named: bool) -> list[tuple]:
    """The rows of one run of sorted, distinct paths with what is held at their last nodes.

    Nodes that no other run can share come out finished. The others come out as
    what they hold so far, along the first and the last path; with ``whole``
    there are none. ``named`` gives every finished node its key.
    """
    turns = sorted({path[at : at + TURN_BYTES] for path, _ in paths for at in range(0, len(path), TURN_BYTES)})
    tree = _SearchTree({turn: i for i, turn in enumerate(turns)})
    for i in _middle_first(len(paths)):
        path, held = paths[i]
        nodes = tree.walk(path)
        for node, values in zip(nodes[len(nodes) - len(held) :], held):
            if values:
                tree.add(node, *values)
    edges = [] if whole else [tree.walk(path) for path in dict.fromkeys((paths[0][0], paths[-1][0]))]
    shared = {node for edge in edges for node in edge}
    for node in range(len(tree.turn) - 1, -1, -1):
        if node not in shared:
            tree.leaves[node] = tree.leaves[node] or 1
            if node:
                tree.saved[node] += (tree.members[node] - 1) * int.from_bytes(turns[tree.turn[node]][16:], "big")
                tree.add(tree.parent[node], tree.members[node], tree.least[node], tree.leaves[node], tree.saved[node], 1, None)

    rows, depth, prefix = [], [0] * len(tree.turn), {}
    for node in range(len(tree.turn)):
        parent = tree.parent[node]
        if node:
            depth[node] = depth[parent] + 1
        if named or node in shared:
            prefix[node] = prefix[parent].copy() if node else hashlib.sha256()
            prefix[node].update(turns[tree.turn[node]] if node else b"")
        if node not in shared:
            apart = parent in shared
            members, least, leaves, saved, children, ends = tree.held(node)
            rows.append((
                least, depth[node], None if apart or not node else tree.least[parent], members, children, leaves, saved, ends or _NO_ENDS,
                prefix[node].digest() if named else None, prefix[parent].digest() if apart else None, None, None,
            ))
    told = set()
    for edge, path in zip(edges, (paths[0][0], paths[-1][0])):
        rows.append((None,) * 10 + (path, [None if node in told else tree.held(node) for node in edge]))
        told.update(edge)
    return rows


def _batches(paths: Iterator[tuple[bytes, list]], run_paths: int, whole: bool, named: bool) -> Iterator[pa.RecordBatch]:
    """Cut sorted paths into runs of bounded size and return the rows of each."""
    names = [f.name for f in _HELD]

    def batch(run: list[tuple[bytes, list]]) -> pa.RecordBatch:
        *columns, held = zip(*_run(run, whole, named))
        held = [h and [v and dict(zip(names, v)) for v in h] for h in held]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip([*columns, held], _NODES)], schema=_NODES)

    run, turns = [], 0
    for path in paths:
        if run and not whole and (len(run) == run_paths or turns > RUN_TURNS):
            yield batch(run)
            run, turns = [], 0
        run.append(path)
        turns += len(path[0]) // TURN_BYTES
    if run:
        yield batch(run)


def _with_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, list]]:
    """Each distinct path of sorted pieces, with its members and the digest of their ids, read piece by piece."""
    path = None
    for batch in batches:
        for row in batch.to_pylist():
            if row["path"] != path:
                if path is not None:
                    yield path, [(members, least, 0, 0, 0, ends.hexdigest())]
                path, members, least, ends = row["path"], 0, row["least"], hashlib.sha256()
            elif members:
                ends.update(b",")
            ends.update(row["ids"].encode())
            members += row["members"]
            least = min(least, row["least"])
    if path is not None:
        yield path, [(members, least, 0, 0, 0, ends.hexdigest())]


def _with_held(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, list]]:
    for batch in batches:
        for row in batch.to_pylist():
            yield row["path"], [h and tuple(h.values()) for h in row["held"]]


def prefix_trie(conversations: DataFrame, run_paths: int = RUN_PATHS) -> DataFrame:
    """One row per node of the trie of ``conversations``, which has ``conv_id`` and ``turns`` as ``turn_lists`` gives them.

    Returns ``conv_id`` (the node's smallest member), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (childless nodes from it on), ``saved_tokens`` (over the nodes from
    it on, the bytes of the last text times all members but one) and
    ``ends_sha256`` (the digest of the ids of the conversations that end there, in
    order and joined by commas). A search tree takes up to ``run_paths`` different
    conversations.

    A conversation without turns is a member of the root alone. Each ``conv_id``
    must be given once. An empty table gives an empty result; other columns are not
    read. A task holds the turns of one run as digests, or of one conversation if
    that is longer than a run.
    """
    n, schema = shuffle_partitions(conversations.sparkSession), from_arrow_schema(_NODES)
    pieces = (
        conversations.select("conv_id", F.unhex(F.array_join("turns", "")).alias("path"))
        .groupBy("path", F.expr(f"conv_id div {IDS_TOGETHER}").alias("piece"))
        .agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
        .select("path", "piece", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"), F.size("ids").alias("members"), F.get("ids", F.lit(0)).alias("least"))
    )
    ranged = pieces.repartitionByRange(n, "path").sortWithinPartitions("path", "piece")
    tiers = [materialize(ranged.mapInArrow(lambda b: _batches(_with_ends(b), run_paths, False, False), schema))]
    while True:
        edges = tiers[-1].where("path is not null").select("path", "held")
        left = edges.count()
        whole = left <= run_paths
        ranged = edges.coalesce(1) if whole else edges.repartitionByRange(-(-left // run_paths), "path")
        merged = ranged.sortWithinPartitions("path").mapInArrow(lambda b, whole=whole: _batches(_with_held(b), run_paths, whole, True), schema)
        tiers.append(materialize(merged))
        if whole:
            break
    nodes, merged = tiers[0], tiers[1]
    for tier in tiers[2:]:
        merged = merged.unionByName(tier)
    nodes = nodes.unionByName(merged).where("path is null").drop("path", "held", "key")
    parents = merged.where("path is null").select("key", F.col("conv_id").alias("least"))
    return nodes.join(parents, F.col("parent_key") == F.col("key"), "left").select(
        "conv_id",
        "depth",
        F.coalesce("parent_conv_id", "least").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        "ends_sha256",
    )
