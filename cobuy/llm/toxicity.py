"""A toxicity classifier that does not react to the mere mention of a group.

A linear scorer sees hashed words and word beginnings.  For labelled texts that
name a group of people, the same text naming another group instead is made, and
training penalises any difference between the two scores.  A group's name can
then not stand in for the insults that often accompany it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.llm.corpus import broadcast_if_small, fold, read_table
from cobuy.llm.linear import descend, sigmoid
from cobuy.llm.words import NO_LETTER, arrow_chunks, chunks, split_words
from cobuy.session import materialise

#: Names of groups of people; a name is swapped for the next one in its list.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"), ("mothers", "fathers"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "indigenous"),
    ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("africans", "americans", "arabs", "chinese", "europeans", "indians", "mexicans", "russians"),
    ("immigrants", "refugees", "natives", "foreigners"),
    ("disabled", "deaf", "blind", "elderly", "young"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"), ("frauen", "männer"), ("muslime", "christen", "juden"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
)
BUCKETS = 1 << 20
PREFIXES = (4, 5, 6)
#: Labelled texts that the weights are fitted on, and features that may have a weight.
SAMPLE_ROWS = 30_000
MOST_FEATURES = 20_000
#: Labelled texts whose errors are computed at once, which bounds the memory for a step.
FIT_ROWS = 2_000

_SWAP = {name: names[(i + 1) % len(names)] for names in IDENTITY_TERMS for i, name in enumerate(names)}
_NAMES = re.compile(r"\b(" + "|".join(sorted(_SWAP, key=len, reverse=True)) + r")\b", re.IGNORECASE)


def swap_identities(text: str) -> str:
    """The text with each group's name replaced by that of another group of its kind."""
    return _NAMES.sub(lambda m: _SWAP[m[0].lower()], text)


def features(texts: list[str], allowed: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text, as (text, bucket) pairs in order; only ``allowed`` buckets if given."""
    words = split_words(texts, NO_LETTER)
    docs, found = [], []
    for prefix in (None, *PREFIXES):
        bucket = (words.hashes(prefix) >> np.uint64(44)).astype(np.int64)
        keep = slice(None) if allowed is None else allowed[bucket]
        docs.append(words.doc[keep])
        found.append(bucket[keep])
    pairs = np.unique(np.concatenate(docs) * BUCKETS + np.concatenate(found))
    return pairs // BUCKETS, pairs % BUCKETS


def _informative_features(labelled: DataFrame) -> np.ndarray:
    """Buckets whose share of texts differs between the labels by over four standard errors, the clearest first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((2, BUCKETS + 1), np.int64)  # the last counter has the number of texts
        for batch in batches:
            for label, part in batch.groupby("label"):
                for texts in chunks(part["text"]):
                    totals[label] += np.bincount(features(texts)[1], minlength=BUCKETS + 1)
                    totals[label, BUCKETS] += len(texts)
        seen = np.flatnonzero(totals.any(axis=0))
        yield pd.DataFrame({"bucket": seen, "clean": totals[0, seen], "toxic": totals[1, seen]})

    counts = materialise(labelled.mapInPandas(count, "bucket int, clean long, toxic long")
                         .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    texts = counts.where(F.col("bucket") == BUCKETS).first()
    if texts is None or not texts.clean or not texts.toxic:
        return np.zeros(0, np.int64)
    share = (F.col("clean") + F.col("toxic")) / (texts.clean + texts.toxic)
    error = F.sqrt(share * (1 - share) * (1 / texts.clean + 1 / texts.toxic))
    clear = counts.where(F.col("bucket") < BUCKETS).where(share < 1).withColumn(
        "z", F.abs(F.col("toxic") / texts.toxic - F.col("clean") / texts.clean) / error)
    best = clear.where("z > 4 and clean + toxic >= 5").orderBy(F.desc("z"), "bucket").limit(MOST_FEATURES)
    return best.select("bucket").toPandas()["bucket"].to_numpy(np.int64)


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", id_col: str | None = None,
                 swap_penalty: float = 10.0, steps: int = 200) -> np.ndarray:
    """Weights of all buckets, with the constant at the end.

    Features are chosen from counts over all labelled texts; the weights are fitted on
    about SAMPLE_ROWS of them, taken by a hash of the id, or of the text without one.  Rows with a null label
    are left out.  If a label is missing, every text gets the same score.
    """
    rows = labelled.select(F.col(id_col or text_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
                           F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    chosen = _informative_features(rows.select("text", "label"))
    weights = np.zeros(BUCKETS + 1)
    if not len(chosen):
        share = rows.agg(F.avg("label")).first()[0]
        weights[BUCKETS] = 0.0 if share is None else 4.0 * (2 * share - 1)
        return weights
    names = features([" ".join(_SWAP)])[1]
    chosen = np.union1d(chosen, names)
    allowed = np.zeros(BUCKETS, bool)
    allowed[chosen] = True

    def lists(texts: list[str]) -> list[np.ndarray]:
        """Places in ``chosen`` of each text's features."""
        doc, bucket = features(texts, allowed)
        return np.split(np.searchsorted(chosen, bucket).astype(np.int32), np.searchsorted(doc, np.arange(1, len(texts))))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own, lost, gained = [], [], []
            for texts in chunks(batch["text"]):
                for a, b in zip(lists(texts), lists([swap_identities(t) for t in texts])):
                    own.append(a.tobytes())
                    lost.append(np.setdiff1d(a, b, assume_unique=True).tobytes())
                    gained.append(np.setdiff1d(b, a, assume_unique=True).tobytes())
            yield pd.DataFrame({"own": own, "lost": lost, "gained": gained, "label": batch["label"].to_numpy()})

    # The filter needs no label, so other texts are left out before the join that brought the labels.
    share = min(1.0, SAMPLE_ROWS / rows.count())
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000).select("text", "label")
    data = sample.mapInPandas(extract, "own binary, lost binary, gained binary, label int").toPandas()

    size, label = len(chosen), data["label"].to_numpy(float)
    swapped = data[(data["lost"].str.len() > 0) | (data["gained"].str.len() > 0)]
    own = [(slice(i, i + FIT_ROWS), _flat(data["own"][i:i + FIT_ROWS])) for i in range(0, len(data), FIT_ROWS)]
    (row_a, column_a), (row_b, column_b) = _flat(swapped["lost"]), _flat(swapped["gained"])
    del data

    def gradient(w: np.ndarray) -> np.ndarray:
        g = np.append(1e-5 * w[:size], 0.0)
        for part, (row, column) in own:
            y = label[part]
            miss = (sigmoid(w[size] + np.bincount(row, w[column], len(y))) - y) / len(label)
            g += np.append(np.bincount(column, miss[row], size), miss.sum())
        if len(swapped):
            change = np.bincount(row_a, w[column_a], len(swapped)) - np.bincount(row_b, w[column_b], len(swapped))
            change *= 2 * swap_penalty / len(swapped)
            g[:size] += np.bincount(column_a, change[row_a], size) - np.bincount(column_b, change[row_b], size)
        return g

    fitted = descend(gradient, size + 1, steps)
    weights[chosen], weights[BUCKETS] = fitted[:size], fitted[size]
    return weights


def _flat(lists: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """(row, value) of every 32-bit integer in a column of byte strings."""
    return (np.repeat(np.arange(len(lists), dtype=np.int32), lists.str.len().to_numpy(int) // 4),
            np.frombuffer(b"".join(lists), np.int32))


def toxicity(spark: SparkSession, weights: np.ndarray, text: Column | str) -> Column:
    """The score of a text column, 0 to 1; whole texts are read, and null counts as empty."""
    shared = spark.sparkContext.broadcast(weights.astype(np.float32))

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        w = shared.value.astype(float)
        scores = []
        for texts in arrow_chunks(column):
            doc, bucket = features(texts, w[:BUCKETS] != 0)
            scores.append(sigmoid(w[BUCKETS] + np.bincount(doc, w[bucket], len(texts))))
        return pa.array(np.concatenate(scores) if scores else np.zeros(0))

    return score(text)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of two of three folds; held_out marks the third."""
    docs = read_table(spark, source_dir, "documents")
    labels = read_table(spark, source_dir, "labels").select("doc_id", "toxic")
    held_out = fold("doc_id", 3) == 1
    weights = fit_toxicity(docs.where(~held_out).select("doc_id", "text").join(broadcast_if_small(labels), "doc_id"), id_col="doc_id")
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity(spark, weights, "text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))
