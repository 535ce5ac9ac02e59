"""Language identification for texts that may mix languages.

Character trigrams are counted for every language in the labelled documents.  Each
word of a text then has a likelihood under every language, and expectation-maximisation
finds the proportions of languages that explain the words best.  A
language is added to a text's set only if it raises the likelihood by more than a
penalty for the extra proportion.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.llm.corpus import fold, read_table
from cobuy.llm.words import NO_LETTER, Words, chunks, mix, split_words

#: Trigrams share this many counters, so a language's table has a fixed size.
BUCKETS = 1 << 16
ROUNDS = 8
UNKNOWN = "und"


def _trigrams(words: Words) -> np.ndarray:
    """The counter of the three bytes around each position; everything that is no letter counts as a space."""
    data = np.where(NO_LETTER[words.data], np.uint8(32), words.data).astype(np.uint64)
    data = np.concatenate([[np.uint64(32)], data, [np.uint64(32)]])
    return (mix(data[:-2] | data[1:-1] << np.uint64(8) | data[2:] << np.uint64(16)) % np.uint64(BUCKETS)).astype(np.int64)


def trigram_counts(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """(lang, bucket, n) over all documents that have a language; summed in each task before the shuffle."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, part in batch.groupby("lang"):
                total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for texts in chunks(part["text"]):
                    words = split_words(texts, NO_LETTER)
                    total += np.bincount(_trigrams(words)[~NO_LETTER[words.data]], minlength=BUCKETS)
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": seen, "n": total[seen]})

    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null")
    return rows.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Log-probabilities of trigrams in each language."""

    def __init__(self, counts: pd.DataFrame):
        self.languages = sorted(counts["lang"].unique())
        table = np.zeros((len(self.languages), BUCKETS))
        table[np.searchsorted(self.languages, counts["lang"]), counts["bucket"]] = counts["n"]
        table += 0.5
        self.log_p = np.log(table / table.sum(axis=1, keepdims=True))

    def _word_likelihoods(self, words: Words) -> np.ndarray:
        """Likelihood of each word (columns) in each language, relative to the word's best."""
        trigrams = _trigrams(words)
        found = np.empty((len(self.languages), len(words.start)))
        sums = np.zeros(len(trigrams) + 1)
        for row, log_p in zip(found, self.log_p):
            np.cumsum(log_p[trigrams], out=sums[1:])
            np.subtract(sums[words.end], sums[words.start], out=row)
        return np.exp(np.maximum(found - found.max(axis=0), -60))

    def mixtures(self, texts: list[str]) -> list[list[tuple[str, float]]]:
        """The languages of each text with their shares of its words, largest first; none without a letter."""
        words = split_words(texts, NO_LETTER)
        out: list[list[tuple[str, float]]] = [[] for _ in texts]
        texts_with_words = np.flatnonzero(np.diff(words.first))
        if not self.languages or not len(texts_with_words):
            return out
        shares = select_languages(self._word_likelihoods(words), words.first[texts_with_words])
        for i, share in zip(texts_with_words, shares):
            if any(map(str.isalpha, texts[i])):
                order = np.lexsort((np.arange(len(share)), -share))
                out[i] = [(self.languages[j], min(1.0, float(share[j]))) for j in order if share[j] > 0]
        return out


def _maximise(likelihood: np.ndarray, first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares (rows) that explain each text's words best, and the probability of each word under them."""
    shares = np.full((len(likelihood), len(first)), 1 / len(likelihood))
    for _ in range(ROUNDS):
        weighted = likelihood * np.repeat(shares, size, axis=1)
        weighted /= weighted.sum(axis=0)
        shares = np.add.reduceat(weighted, first, axis=1) / size
    return shares, (likelihood * np.repeat(shares, size, axis=1)).sum(axis=0)


def select_languages(likelihood: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Shares of the languages (columns) in each text (rows); ``first`` has each text's first word.

    A text's set starts with its best single language.  The language that would raise
    the likelihood fastest joins it, as long as the likelihood then grows by more than
    half the logarithm of the number of words; texts without such a language are done.
    """
    size = np.diff(np.append(first, likelihood.shape[1]))
    text = np.arange(len(first))
    single = np.add.reduceat(np.log(likelihood), first, axis=1)
    chosen = single.argmax(axis=0)[None, :]
    score = single.max(axis=0)
    out = np.zeros((len(first), len(likelihood)))
    out[text, chosen[0]] = 1
    mixed = likelihood[np.repeat(chosen[0], size), np.arange(likelihood.shape[1])]
    for k in range(1, len(likelihood)):
        rise = np.add.reduceat(likelihood / mixed, first, axis=1)
        rise[chosen, np.arange(len(first))] = -1
        chosen = np.vstack([chosen, rise.argmax(axis=0)])
        own = likelihood[np.repeat(chosen, size, axis=1), np.arange(likelihood.shape[1])]
        shares, mixed = _maximise(own, first, size)
        reached = np.add.reduceat(np.log(mixed), first) - k * (1 + np.log(size) / 2)
        grows = reached > score
        if not grows.any():
            break
        text, chosen, score, shares = text[grows], chosen[:, grows], reached[grows], shares[:, grows]
        out[text] = 0
        out[text, chosen] = shares
        words = np.repeat(grows, size)
        likelihood, mixed, size = likelihood[:, words], mixed[words], size[grows]
        first = np.cumsum(size) - size
    return out


def identify_languages(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> DataFrame:
    """``id_col`` and ``languages``, an array of (lang, share) with the largest share first.

    The model is learned from the texts of ``training`` that have a language.
    The array is empty for a text that is null or has no letter, and for all texts if nothing
    could be learned.  Whole texts are read; repeated rows are all returned.
    """
    counts = trigram_counts(training, text_col, lang_col).toPandas()  # at most BUCKETS rows for each language
    model = docs.sparkSession.sparkContext.broadcast(LanguageModel(counts))

    def identify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [m for texts in chunks(batch["_text"]) for m in model.value.mixtures(texts)]
            yield pd.DataFrame({"_id": batch["_id"], "languages": [[{"lang": a, "share": b} for a, b in m] for m in found]})

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
            .mapInPandas(identify, f"_id {id_type}, languages array<struct<lang string, share double>>")
            .withColumnRenamed("_id", id_col))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main language of every document, learned from three of four folds; held_out marks the fourth."""
    docs = read_table(spark, source_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    found = identify_languages(docs, docs.where(~held_out))
    main = F.get("languages", F.lit(0))
    return found.select("doc_id", held_out.alias("held_out"), F.coalesce(main["lang"], F.lit(UNKNOWN)).alias("lang_pred"),
                        F.coalesce(main["share"], F.lit(0.0)).alias("score"), "languages")
