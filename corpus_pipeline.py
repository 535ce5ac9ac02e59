"""From raw documents to packed training sequences.

Toxic and low-quality documents go, one document of each group of near copies
stays, the sources are mixed by temperature, and the result is tokenised and packed.
Each stage is written as Parquet before the next one reads it.  A failed run that is
started again with the same folder goes on after its last finished stage.

Null and empty texts and repeated rows go through the stages as their operators define it; a table
without rows gives an empty result.  Further columns of the documents are kept up to the last stage.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.llm.corpus import broadcast_if_small, read_table
from cobuy.llm.jaccard import jaccard_groups
from cobuy.llm.mixing import mix_sources
from cobuy.llm.packing import pack_documents
from cobuy.llm.quality import fit_quality, quality
from cobuy.llm.tokens import tokenizer_file
from cobuy.llm.toxicity import fit_toxicity, toxicity
from cobuy.session import fresh_dir, materialise

TOXIC_FROM = 0.7
GOOD_FROM = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below TOXIC_FROM; the classifier learns from the ``labels`` table."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic")
    weights = fit_toxicity(docs.select("doc_id", "text").join(broadcast_if_small(labels), "doc_id"), id_col="doc_id")
    return docs.where(toxicity(spark, weights, "text") < TOXIC_FROM)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are good with a probability of GOOD_FROM or more."""
    return docs.where(quality(spark, fit_quality(docs, id_col="doc_id"), "text") >= GOOD_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares 80 % of its five-word sequences."""
    groups = jaccard_groups(docs)
    by_id = groups.groupBy("doc_id").agg(F.max(F.col("doc_id") != F.col("component_id")).alias("_copy"), F.count("*").alias("_n"))
    found = broadcast_if_small(materialise(by_id.where("_copy or _n > 1")))
    # Rows that repeat an id are one document too.
    once = docs.join(found.where("not _copy").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").unionByName(once).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once, those of small sources up to 1.5 times on average."""
    return mix_sources(docs, use_col="_use").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and their places in sequences of 2,048 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near copies", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def _finished(spark: SparkSession, stage: str) -> str | None:
    """The folder of a stage that was written completely."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{stage}-*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return found[0].getPath().getParent().toString() if found else None


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the table ``documents`` of a corpus folder.

    ``folder`` keeps the results of the stages; it is a new one by default.
    """
    folder = folder or fresh_dir(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        if not _finished(spark, f"{folder}/{number}"):
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}-{uuid4().hex}")
        docs = spark.read.parquet(_finished(spark, f"{folder}/{number}"))
    return docs
