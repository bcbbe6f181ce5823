"""Token counts through a cache keyed by content.

The cache is a Parquet table ``(version, digest, n_tokens)``: the digest of a
tokenizer file, the digest of a text, and the text's token count. Texts are
reduced to distinct digests first (copies collapse before the shuffle), the
cache answers those it knows, and only the rest is encoded and appended.
A digest is SHA-256 of the text's UTF-8 bytes; null counts as empty. Texts are
not changed otherwise, since that would change their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.arrow import map_batches
from reelhouse.llm.tokens import Encoder
from reelhouse.sources.warehouse import FileSystem, new_run_id
from reelhouse.sources.work import materialize

CACHE_SCHEMA = "version string, digest binary, n_tokens long"


def read_cache(spark, location: str) -> DataFrame:
    """Every count stored under ``location``; empty where there is none yet."""
    if not FileSystem(spark).exists(location):
        return spark.createDataFrame([], CACHE_SCHEMA)
    return spark.read.schema(CACHE_SCHEMA).option("recursiveFileLookup", "true").parquet(location)


def count_tokens(docs: DataFrame, encoder: Encoder, cache: str, text: str = "text", output: str = "n_tokens") -> DataFrame:
    """Add ``output``, the token count of ``text``, to every row of ``docs``.

    ``cache`` is a folder that all executors reach. Each call appends one
    folder of new counts there; calls that run at once may store a count
    twice, which lookups allow for. Null and empty texts have 0 tokens,
    repeated rows are all kept, an empty table gives an empty result, and an
    existing column called ``output`` is replaced.
    """
    spark = docs.sparkSession
    content = F.coalesce(F.col(text), F.lit(""))
    digest = F.unhex(F.sha2(content, 256))
    known = read_cache(spark, cache).where(F.col("version") == encoder.version).select("digest")
    misses = (
        docs.select(digest.alias("digest"), content.alias("text"))
        .dropDuplicates(["digest"])
        .join(known, "digest", "left_anti")
    )
    shared = spark.sparkContext.broadcast(encoder)

    def encode(batch):
        count = shared.value.encode
        digests, texts = batch.columns
        return [[shared.value.version] * batch.num_rows, digests, [len(count(t)) for t in texts.to_pylist()]]

    map_batches(misses, encode, CACHE_SCHEMA).write.parquet(f"{cache}/{new_run_id()}")
    # Stored, so that Spark can split the join below where many rows hold one text.
    counts = materialize(
        read_cache(spark, cache)
        .where(F.col("version") == encoder.version)
        .groupBy(F.col("digest").alias("__digest"))
        .agg(F.max("n_tokens").alias("__n_tokens"))
    )
    return (
        docs.drop(output)
        .withColumn("__digest", digest)
        .join(counts, "__digest", "left")
        .withColumn(output, F.col("__n_tokens"))
        .drop("__digest", "__n_tokens")
    )
