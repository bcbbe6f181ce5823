"""Prepare a corpus for training, from raw documents to packed sequences.

Each stage takes the documents the one before it left, as a table with the
columns of ``documents``, and applies one operator of ``reelhouse.llm``. The
last one returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import mixing, near_duplicates, packing, repeated_passages, toxicity
from reelhouse.llm.tokens import Encoder, tokenizer_path
from reelhouse.sources.tables import read_table
from reelhouse.sources.work import materialize

# Toxicity score from which a document is rejected.
REJECT_FROM = 0.7
# Words of a passage that may stand only once in the corpus.
PASSAGE_WORDS = 50


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below ``REJECT_FROM``, learnt from the marked ones."""
    marks = read_table(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("mark"))
    scored = toxicity.score(docs, toxicity.fit(docs, marks), output="__toxicity")
    return scored.where(F.col("__toxicity") < REJECT_FROM).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return near_duplicates.keep_one_of_each(docs).select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document without the passages of ``PASSAGE_WORDS`` words that occur more than once; its text may be empty then."""
    left = repeated_passages.remove_repeats(docs, as_text=True, words=PASSAGE_WORDS)
    return left.withColumn("text", F.col("kept")).withColumn("n_chars", F.length("kept").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of its source takes it, up to three times or not at all."""
    mixed = mixing.mix(docs).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents, packed into sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, Encoder.from_file(tokenizer_path()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each stage's result is stored and read again by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
