"""Token counts of documents, with a cache keyed by content and tokenizer digests.

A document's content digest is joined to the counts stored for the same
tokenizer version.  Only distinct contents without a stored count are encoded,
and their counts are appended to the cache.  Copies of a text, in one corpus
or in later versions of it, are therefore encoded once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.llm.corpus import read_table
from cobuy.llm.tokens import encoder, share_tokenizer, tokenizer_file
from cobuy.llm.words import chunks
from cobuy.session import fresh_dir

CACHE_SCHEMA = "content binary, n_tokens long, tokenizer string"


def _stored_counts(spark: SparkSession, cache_dir: str, version: str) -> DataFrame:
    """Counts kept for a tokenizer version, one row per content; none if the cache does not exist yet."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(cache_dir)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], "content binary, n_tokens long")
    stored = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir).where(F.col("tokenizer") == version)
    return stored.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id_col``, n_bytes (UTF-8) and n_tokens of each document.

    A null text counts as empty and has no tokens.  Repeated rows are all
    returned.  ``cache_dir`` is a lasting folder that all executors share; it
    is created when missing.  Writers append to it, so a run that is repeated
    after a failure may store a count twice, which changes no result.
    """
    spark = docs.sparkSession
    definition = share_tokenizer(spark, tokenizer_path)
    version = hashlib.sha256(definition.value.encode()).hexdigest()[:32]
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col), text.alias("_text"), F.unhex(F.md5(text)).alias("content"),
                       F.xxhash64(id_col).alias("_row"))
    digested = rows.select(id_col, F.octet_length("_text").cast("long").alias("n_bytes"), "content", "_row")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = [len(ids) // 4 for texts in chunks(batch["_text"]) for ids in encoder(definition.value).encode(texts)]
            yield pd.DataFrame({"content": batch["content"], "n_tokens": counts})

    known = _stored_counts(spark, cache_dir, version)
    # One document stands for all copies of its text.  Only ids and digests are grouped, never texts.
    misses = digested.join(known, "content", "left_anti").groupBy("content").agg(F.min("_row").alias("_row"))
    # Repeated rows of the chosen document become one; the join has already brought them together.
    chosen = rows.join(misses, ["content", "_row"]).groupBy("content", "_row").agg(F.first("_text").alias("_text"))
    (chosen.select("content", "_text").mapInPandas(encode, "content binary, n_tokens long")
     .withColumn("tokenizer", F.lit(version)).write.mode("append").parquet(cache_dir))
    counts = _stored_counts(spark, cache_dir, version)
    return digested.join(counts, "content").select(id_col, "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, source_dir: str, tokenizer_path: str | None = None,
                          cache_dir: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document, and whether it exceeds a context of ``limit`` tokens.

    Without ``cache_dir`` the cache is a new folder, so everything distinct is encoded.
    """
    counts = count_tokens(read_table(spark, source_dir, "documents"),
                          tokenizer_path or tokenizer_file("byte_bpe_50k.json"),
                          cache_dir or fresh_dir(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
