"""Mixing the sources of a corpus by temperature.

A source's weight is its share of tokens raised to an exponent: 1 keeps the natural
mix, 0 gives all sources the same weight.  The exponent is found by
bisection, so that the mix is as varied as wanted without repeating any source too often.
Everything here is DataFrame code.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.llm.corpus import broadcast_if_small, read_table
from cobuy.session import materialise

#: Exponents tried at once; each pass over the table of sources narrows the interval by this factor.
TRIED = 16
PASSES = 6
#: Blocks of each source's permutation.
BLOCKS = 256


@dataclass(frozen=True)
class Mix:
    """Exponent of the token shares, the sum of all powers, and the tokens that the mix has room for."""

    exponent: float
    powers: float
    budget: float


def _bisect(sources: DataFrame, fits) -> float:
    """The smallest exponent from 0 to 1 that ``fits`` accepts, given (exponent, entropy, most repeats)."""
    share, low, high = F.col("share"), 0.0, 1.0
    for _ in range(PASSES):
        tried = [low + (high - low) * (i + 1) / TRIED for i in range(TRIED - 1)]
        row = sources.agg(*[f(F.pow(share, F.lit(a)) * g).alias(f"{name}{i}") for i, a in enumerate(tried) for name, f, g in (
            ("s", F.sum, F.lit(1)), ("l", F.sum, F.log(share)), ("m", F.max, 1 / share), ("n", F.min, 1 / share))]).first()
        for i, a in enumerate(tried):
            entropy = math.log(row[f"s{i}"]) - a * row[f"l{i}"] / row[f"s{i}"]
            if fits(a, entropy, row[f"m{i}"] / row[f"n{i}"]):
                high = a
                break
            low = a
    return high


def choose_mix(sources: DataFrame, evenness: float, most_repeats: float) -> Mix | None:
    """The mix for a table of sources with their tokens; None if there are no tokens.

    ``evenness`` is the wanted entropy as a part of the highest one.  The limit on repeats goes first: no document may be used
    more than ``most_repeats`` times as often as another.  The budget
    is the smallest with which every source is used whole at least once.
    """
    tokens, count = sources.agg(F.sum("tokens"), F.count("*")).first()
    if not tokens:
        return None
    shares = sources.select((F.col("tokens") / tokens).alias("share"))
    wanted = evenness * math.log(count)
    # Entropy falls as the exponent rises, so the even mix is the largest exponent that is still varied enough.
    even = _bisect(shares, lambda a, entropy, repeats: entropy <= wanted) if count > 1 else 1.0
    gentle = _bisect(shares, lambda a, entropy, repeats: repeats <= most_repeats)
    exponent = max(even, gentle)
    power = F.pow("share", F.lit(exponent))
    powers, rarest = shares.agg(F.sum(power), F.min(power / F.col("share"))).first()
    return Mix(exponent, powers, tokens * powers / rarest)


def _place(name: Column, doc_id: Column, copy: Column | int, seed: int) -> Column:
    """A document's place in a permutation of its source, from 0 to 1; each copy has a permutation of its own."""
    copy = F.lit(copy) if isinstance(copy, int) else copy
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), copy.cast("int"), name, doc_id), 11) / float(1 << 53)


def mix_sources(docs: DataFrame, evenness: float = 0.95, most_repeats: float = 1.5, seed: int = 0, id_col: str = "doc_id",
                source_col: str = "source", text_col: str = "text", use_col: str = "use") -> DataFrame:
    """One row for each use of a document: its columns and a struct ``use``.

    The struct has copy (from 0), block, position, and weight, which is that of the document's source.

    Each source gets a budget of tokens (words between white space) by its weight.  Whole passes
    over the source use every document; the last, partial pass takes blocks of its permutation until
    the budget is met, and from the last block the part that is missing.  ``position`` runs from 0 to 1, and
    sorting by it interleaves all sources in the wanted proportions.
    A null source is a source of its own.  A null or empty text has no tokens and is used
    with its source.  If no document has a token, each is used once.
    """
    source, doc_id = F.col(source_col), F.col(id_col).cast("string")
    size = F.regexp_count(F.coalesce(text_col, F.lit("")), F.lit(r"\S+")).cast("long")
    # Sums of tokens for each source and block, over the documents' second and later permutations alike.
    last_block = F.floor(_place(source, doc_id, 1, seed) * BLOCKS).cast("int")
    blocks = materialise(docs.select(source.alias("_source"), last_block.alias("_block"), size.alias("_n"))
                         .groupBy("_source", "_block").agg(F.sum("_n").alias("_n")))
    sources = materialise(blocks.groupBy("_source").agg(
        F.sum("_n").alias("tokens"),
        F.array_sort(F.collect_list(F.struct("_block", "_n"))).alias("_blocks")))  # at most BLOCKS entries
    chosen = choose_mix(sources.where("tokens > 0"), evenness, most_repeats)
    if chosen is None:
        place = _place(source, doc_id, 2, seed)
        return docs.withColumn(use_col, F.struct(
            F.lit(0).alias("copy"), F.floor(place * BLOCKS).cast("int").alias("block"), place.alias("position"),
            F.lit(0.0).alias("weight")))
    total = sources.agg(F.sum("tokens")).first()[0]
    weight = F.pow(F.col("tokens") / total, F.lit(chosen.exponent)) / chosen.powers
    uses = F.when(F.col("tokens") > 0, weight * chosen.budget / F.col("tokens")).otherwise(1.0)
    # The part of the permutation that the last pass covers: whole blocks, then a part of one.
    missing = (F.col("_uses") - F.floor("_uses")) * F.col("tokens")
    covered = F.aggregate("_blocks", F.struct(missing.alias("left"), F.lit(0.0).alias("end")), lambda at, b: F.when(
        at["left"] <= 0, at).otherwise(F.struct(
            (at["left"] - b["_n"]).alias("left"),
            ((b["_block"] + F.when(b["_n"] > at["left"], at["left"] / b["_n"]).otherwise(1.0)) / BLOCKS).alias("end"))))
    plan = (sources.withColumn("_weight", F.when(F.col("tokens") > 0, weight).otherwise(0.0))
            .withColumn("_uses", F.round(uses, 9)).withColumn("_end", covered["end"])
            .select("_source", "_weight", "_uses", F.floor("_uses").cast("int").alias("_passes"), "_end"))
    extra = (_place(source, doc_id, 1, seed) < F.col("_end")).cast("int")
    used = (docs.join(broadcast_if_small(plan), source.eqNullSafe(F.col("_source")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_passes") + extra))))
    # The partial pass comes last and shares its permutation with no other.
    copy = F.when(F.col("_copy") > F.col("_passes"), F.lit(1)).otherwise(F.col("_copy") + 1)
    place = _place(source, doc_id, copy, seed)
    use = F.struct(
        (F.col("_copy") - 1).alias("copy"), F.floor(place * BLOCKS).cast("int").alias("block"),
        F.least((F.col("_copy") - 1 + place) / F.col("_uses"), F.lit(1.0)).alias("position"), F.col("_weight").alias("weight"))
    return used.select(*[docs[c] for c in docs.columns if c != use_col], use.alias(use_col))


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mix of all documents by source: one row for each use of a document, without its text."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "source", "use.*")
