"""Document fingerprints: the k smallest hashes of a text's word shingles.

A bottom-k sketch is an ordered array of 64-bit hashes. The sketch of several
texts together is the k smallest of their sketches, so parts can be sketched
apart and merged. From two sketches follow estimates of the resemblance and
containment of their shingle sets and of the number of distinct shingles; sets
of up to k shingles are compared exactly. Everything is built from Spark's own
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.keys import assign_dense_ids
from reelhouse.sources.work import materialize

SHINGLE_WORDS = 5
# Hashes kept: a standard error of 0.044 for a resemblance of one half.
SIZE = 128


def sketch(text: str | Column, words: int = SHINGLE_WORDS, size: int = SIZE) -> Column:
    """The ``size`` smallest distinct hashes of the text's runs of ``words`` words.

    A text with fewer words has one shingle, the whole of it; a null, empty or
    wordless text has an empty sketch.
    """
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))

    def of_words(tokens: Column) -> Column:
        last = F.greatest(F.size(tokens) - words, F.lit(0))
        hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(tokens, i + j) for j in range(words)]))
        return F.when(F.size(tokens) > 0, F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)).otherwise(
            F.array().cast("array<bigint>")
        )

    # An array of one, so that the words are found once and not at every use.
    return F.get(F.transform(F.array(found), of_words), 0)


def merge(a: str | Column, b: str | Column, size: int = SIZE) -> Column:
    """The sketch of the union of two sketched sets."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: str | Column, b: str | Column, size: int = SIZE) -> Column:
    """Estimated shared part of the union of two sets, 0 to 1; two empty sets are alike."""
    both = merge(a, b, size)
    shared = F.size(F.array_intersect(F.array_intersect(both, a), b))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(shared / F.size(both))


def distinct_shingles(a: str | Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    highest = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / highest)


def containment(a: str | Column, b: str | Column, size: int = SIZE) -> Column:
    """Estimated part of the first set that is in the second, 0 to 1; an empty set is contained."""
    common = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, size)))


def as_text(a: str | Column) -> Column:
    """A sketch as hexadecimal text, 16 digits a hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def compare_with_edits(docs: DataFrame, part: int = 3) -> DataFrame:
    """Fingerprint every text, an edited copy of it and the next document.

    Documents follow each other by descending ``doc_id``, and the first comes
    after the last. The edit replaces the last 1/``part`` of a text, in code
    points, by the first as many of the next document, or all it has. Returns
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.

    A null text counts as empty. Rows that repeat an id are each returned; the
    lowest of their texts stands for that id as a next document. Rows without
    an id are outside the order: their edited text is their own and
    ``near_next`` is null. An empty table gives an empty result; other columns
    are not read.

    Only ids and lengths are put in order as a whole. Texts are shuffled once
    by id, and once more only the part that goes into the document before.
    """
    every = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = every.where("doc_id is not null")
    ids = texts.groupBy("doc_id").agg(F.floor(F.max(F.length("text")) / part).alias("needs"))
    ranked = materialize(assign_dense_ids(ids, [F.desc("doc_id")], id_col="rank"))
    last = ranked.agg(F.max("rank").alias("last"))
    follows = (
        ranked.crossJoin(F.broadcast(last))
        .select(F.col("doc_id").alias("before"), "needs", (F.col("rank") % F.col("last") + 1).alias("rank"))
        .join(ranked.select("doc_id", "rank"), "rank")
        .select("doc_id", "before", "needs")
    )
    heads = (
        texts.join(follows, "doc_id")
        .groupBy("doc_id", "before", "needs")
        .agg(F.min("text").alias("text"))
        .select("before", F.expr("left(text, needs)").alias("head"), sketch("text").alias("next"))
    )
    changed = F.floor(F.length("text") / part)
    edited = F.when(F.col("head").isNull(), F.col("text")).otherwise(
        F.concat(F.left("text", (F.length("text") - changed).cast("int")), F.left("head", changed.cast("int")))
    )
    unplaced = every.where("doc_id is null").withColumns({"head": F.lit(None).cast("string"), "next": F.lit(None).cast("array<bigint>")})
    placed = texts.join(heads, F.col("doc_id") == F.col("before")).select("doc_id", "text", "head", "next")
    sketched = placed.unionByName(unplaced).select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        edited.alias("edited"),
        sketch("text").alias("own"),
        "next",
    )
    return sketched.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "own",
        sketch("edited").alias("changed"),
        "next",
    ).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text("own").alias("fingerprint"),
        as_text("changed").alias("edited_fingerprint"),
        resemblance("own", "changed").alias("near_edited"),
        resemblance("own", "next").alias("near_next"),
    )
