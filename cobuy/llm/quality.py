"""A text quality classifier learned without labels.

Simple rules vote good, bad or nothing on every document.  The rules overlap and err,
so expectation-maximisation estimates how often each one is right from how they agree
over the whole corpus.  The resulting probabilities then train a linear scorer on
hashed pairs of neighbouring word forms, which also judges texts that no rule covers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.llm.corpus import read_table
from cobuy.llm.linear import descend, sigmoid
from cobuy.llm.words import SPACE, arrow_chunks, chunks, mix, split_words

#: Each rule: (measure, good up to, bad from); between the two it does not vote.
#: Measures are shares of a text's words, or of its bytes where the name says so.
RULES = (
    ("symbol_words", 0.04, 0.12),    # words that hold #, $, %, & and the like
    ("bare_symbols", 0.04, 0.12),    # words without any letter or digit
    ("symbol_bytes", 0.02, 0.05),
    ("shouted_words", 0.06, 0.15),   # words in capitals only
    ("exclaimed_words", 0.04, 0.12),
    ("repeated_words", 0.06, 0.15),  # words equal to the one before
    ("stuttered_words", 0.02, 0.08),  # words equal to the two before
    ("repeated_bytes", 0.06, 0.15),
    ("long_words", 0.02, 0.10),      # over 40 bytes
    ("digit_bytes", 0.15, 0.40),
)
GOOD, BAD, NO_VOTE = 0, 1, 2
#: A text needs this many words for the rules to vote.
FEWEST_WORDS = 5
BUCKETS = 1024
#: Documents that the scorer is fitted on, 4 kB each.
SAMPLE_ROWS = 8192

_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_UPPER = np.array([65 <= b <= 90 for b in range(256)])
_LOWER = np.array([97 <= b <= 122 for b in range(256)])
_DIGIT = np.array([48 <= b <= 57 for b in range(256)])
_SYMBOL = np.array([chr(b) in "#$%&*+/<=>@[\\]^_`{|}~" for b in range(256)])
_EXCLAIM = np.array([b == ord("!") for b in range(256)])


def measure(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rules' measures, the number of words, and the shares of hashed word-form pairs of each text."""
    words = split_words(texts, SPACE, lower=False)
    count = np.diff(words.first)

    def held(table: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(table[words.data])])
        return sums[words.end] - sums[words.start]

    per_text = lambda values: np.bincount(words.doc, values, len(texts))
    length = words.end - words.start
    letters, digits, symbols = held(_LETTER), held(_DIGIT), held(_SYMBOL)
    upper, lower, exclaim = held(_UPPER), held(_LOWER), held(_EXCLAIM)
    hashes = words.hashes()
    repeated = np.zeros(len(hashes), bool)
    repeated[1:] = (hashes[1:] == hashes[:-1]) & (words.doc[1:] == words.doc[:-1])
    stuttered = repeated & np.append(False, repeated[:-1])[:len(repeated)]
    shouted = (upper > 1) & (lower == 0)
    bare = letters + digits == 0
    total, size = np.maximum(count, 1), np.maximum(per_text(length), 1)
    measures = np.stack([
        per_text(symbols > 0) / total, per_text(bare) / total, per_text(symbols) / size, per_text(shouted) / total,
        per_text(exclaim > 0) / total, per_text(repeated) / total,
        per_text(stuttered) / total, per_text(repeated * length) / size, per_text(length > 40) / total, per_text(digits) / size])
    form = ((symbols > 0) + 2 * bare + 4 * shouted + 8 * (exclaim > 0) + 16 * repeated + 32 * (upper == 1)
            + 64 * np.minimum(length // 4, 3) + 256 * (digits > 0)).astype(np.uint64)
    before = np.concatenate([[np.uint64(511)], form[:-1]])
    before[words.first[:-1][count > 0]] = 511
    bucket = (mix(before * np.uint64(512) + form) % np.uint64(BUCKETS)).astype(np.int64)
    forms = np.bincount(words.doc * BUCKETS + bucket, minlength=len(texts) * BUCKETS).reshape(-1, BUCKETS)
    return measures.T, count, np.sqrt(forms / total[:, None])


def votes(measures: np.ndarray, count: np.ndarray) -> np.ndarray:
    good, bad = (np.array([rule[i] for rule in RULES]) for i in (1, 2))
    found = np.where(measures <= good, GOOD, np.where(measures >= bad, BAD, NO_VOTE))
    found[count < FEWEST_WORDS] = NO_VOTE
    return found


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Shares of good and bad texts, and how often each rule casts each vote on either.

    ``patterns`` has one row of votes for each combination that occurs, ``counts`` its documents.
    Votes are taken as independent given the quality.
    """
    bad = (patterns == BAD).any(axis=1)
    posterior = np.where(bad, 0.2, 0.95)
    for _ in range(rounds):
        weight = np.stack([posterior, 1 - posterior]) * counts
        prior = (weight.sum(axis=1) + 1) / (counts.sum() + 2)
        cast = np.stack([[[w[patterns[:, j] == v].sum() for v in range(3)] for j in range(patterns.shape[1])] for w in weight])
        cast = (cast + 0.1) / (cast + 0.1).sum(axis=2, keepdims=True)
        posterior = good_probability(patterns, prior, cast)
    return prior, cast


def good_probability(patterns: np.ndarray, prior: np.ndarray, cast: np.ndarray) -> np.ndarray:
    rule = np.arange(patterns.shape[1])
    good, bad = (np.log(prior[c]) + np.log(cast[c][rule, patterns]).sum(axis=1) for c in (0, 1))
    return sigmoid(good - bad)


def sample_texts(texts: DataFrame, total: int) -> DataFrame:
    """At most SAMPLE_ROWS of ``total`` rows (id, text), by a hash of both: copies of a text under other ids are drawn apart."""
    share = min(1.0, 1.2 * SAMPLE_ROWS / total)
    return texts.where(F.pmod(F.xxhash64("id", "text"), F.lit(1_000_000)) < share * 1_000_000).select("text").limit(SAMPLE_ROWS)


def fit_quality(docs: DataFrame, text_col: str = "text", id_col: str | None = None, steps: int = 300) -> np.ndarray:
    """Weights of the linear scorer, with the constant at the end.

    Agreement between rules is counted over all documents; the scorer is fitted
    on at most SAMPLE_ROWS of them, taken by a hash of the id and text, or of the text without an id.  An empty table gives weights of
    zero, which score every text 0.5.
    """
    rows = docs.select(F.col(id_col or text_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    texts = rows.select("text")
    base = 3 ** np.arange(len(RULES))

    def patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(3 ** len(RULES), np.int64)
        for batch in batches:
            for part in arrow_chunks(batch.column(0)):
                total += np.bincount(votes(*measure(part)[:2]) @ base, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"pattern": seen, "n": total[seen]})

    seen = texts.mapInArrow(patterns, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n")).toPandas()
    if not len(seen):
        return np.zeros(BUCKETS + 1)
    model = estimate_accuracies(seen["pattern"].to_numpy()[:, None] // base % 3, seen["n"].to_numpy(float))

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in chunks(batch["text"]):
                measures, count, forms = measure(part)
                yield pd.DataFrame({"forms": [f.astype(np.float32).tobytes() for f in forms],
                                    "good": good_probability(votes(measures, count), *model)})

    data = sample_texts(rows, int(seen["n"].sum())).mapInPandas(examples, "forms binary, good double").toPandas()
    if not len(data):
        return np.zeros(BUCKETS + 1)
    x = np.stack([np.frombuffer(f, np.float32) for f in data["forms"]])
    good = data["good"].to_numpy()

    def gradient(w: np.ndarray) -> np.ndarray:
        miss = ((sigmoid(x @ w[:BUCKETS].astype(np.float32) + w[BUCKETS]) - good) / len(good)).astype(np.float32)
        return np.append(miss @ x + 1e-5 * w[:BUCKETS], miss.sum())

    return descend(gradient, BUCKETS + 1, steps)


def quality(spark: SparkSession, weights: np.ndarray, text: Column | str) -> Column:
    """The probability that a text is good; whole texts are read, and null counts as empty."""
    shared = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        w = shared.value
        scores = [sigmoid(measure(texts)[2] @ w[:BUCKETS] + w[BUCKETS]) for texts in arrow_chunks(column)]
        return pa.array(np.concatenate(scores) if scores else np.zeros(0))

    return score(text)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality score of every document, and whether a filter at 0.5 keeps it."""
    docs = read_table(spark, source_dir, "documents")
    weights = fit_quality(docs, id_col="doc_id")
    return docs.select("doc_id", quality(spark, weights, "text").alias("score")).withColumn("kept", F.col("score") >= 0.5)
