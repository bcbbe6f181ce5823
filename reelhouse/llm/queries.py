"""Each operator applied to its whole table of a folder, as ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import (
    decontamination,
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
from reelhouse.llm.tokens import Encoder, tokenizer_path
from reelhouse.session import shared_root
from reelhouse.sources.tables import read_table
from reelhouse.sources.warehouse import new_run_id

# Tokens a document may have and still fit one context.
CONTEXT_TOKENS = 1024
# Score from which a text counts as its label's positive case.
POSITIVE_FROM = 0.7


def _fold(key: str, folds: int):
    """A fixed fold of each row: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def _marks(spark: SparkSession, folder: str, label: str) -> DataFrame:
    return read_table(spark, folder, "labels").select("doc_id", F.col(label).alias("mark"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, and its length."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return page_text.extract(pages).withColumn("n_chars", F.length("text").cast("long"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document, and which pass the base rule and the boosted trees."""
    docs = read_table(spark, folder, "documents")
    return quality_rules.judge(docs, quality_rules.fit_quality(docs, _marks(spark, folder, "quality")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; every third fold of the labels is held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    marks = _marks(spark, folder, "toxic").where(_fold("doc_id", 3) != 1)
    scored = toxicity.score(docs, toxicity.fit(docs, marks))
    return _with_verdict(scored.withColumn("held_out", _fold("doc_id", 3) == 1))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from good ones alone; every fourth fold of the labels is held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    trusted = _marks(spark, folder, "quality").where((_fold("doc_id", 4) != 2) & (F.col("mark") == 1))
    scored = quality_classifier.score(docs, quality_classifier.fit_quality(docs, trusted))
    return _with_verdict(scored.withColumn("held_out", _fold("doc_id", 4) == 2))


def _with_verdict(scored: DataFrame) -> DataFrame:
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= POSITIVE_FROM).cast("int").alias("predicted"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one context.

    Starts with an empty cache of its own; pass a lasting folder to
    ``token_counts.count_tokens`` to keep counts between runs.
    """
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    docs = read_table(spark, folder, "documents").select("doc_id", "text", n_bytes.alias("n_bytes"))
    cache = f"{shared_root(spark)}/reelhouse/token_counts/{new_run_id()}"
    counted = token_counts.count_tokens(docs, Encoder.from_file(tokenizer_path()), cache)
    return counted.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut and packed into sequences of at most 2048 tokens."""
    docs = read_table(spark, folder, "documents")
    return packing.pack_documents(docs, Encoder.from_file(tokenizer_path()))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by three-word shingles and a similarity of 0.85."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), size=3, percent=85)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix takes whose sources weigh 1, 2, 3 in turn."""
    docs = read_table(spark, folder, "documents")
    sized = docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    return mixing.mix(sized, F.col("size")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies", "shards")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document, and its likeness to an edited copy and to the next document."""
    return fingerprints.compare_with_edits(read_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes that occur more than once."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    length_of = F.transform("removed", lambda r: r["end"] - r["start"])
    return repeated_passages.remove_repeats(docs).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate(length_of, F.lit(0).cast("long"), lambda a, n: a + n).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat ten words of a benchmark item, and which items those are."""
    found = decontamination.find_benchmark_text(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
