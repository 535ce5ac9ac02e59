"""Candidate rules, their counts and confidences.

A candidate rule takes one member of a mined itemset as the conclusion and
the other members as the premise.  Counting is done per set, not per
(rule, basket): the baskets holding the premise and the conclusion are the
buyers of the itemset, and the baskets holding the premise are the buyers
of the premise, so ``correct = buyers(itemset)`` and
``incorrect = buyers(premise) - correct``.  Both are known from mining,
except for premises that were never mined themselves; their buyers are
counted from the basket items with equi-joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.functions.fractions import ratio, ratio_above
from cobuy.functions.sets import without_item

RULE_COLUMNS = ("premise", "conclusion", "correct", "incorrect", "holdout_correct", "holdout_incorrect")


def candidate_rules(itemsets: DataFrame) -> DataFrame:
    """(premise, conclusion, set_buyers, set_holdout_buyers) for every member of every itemset."""
    exploded = itemsets.select("itemset", "buyers", "holdout_buyers", F.explode("itemset").alias("conclusion"))
    return exploded.select(without_item(F.col("itemset"), F.col("conclusion")).alias("premise"), "conclusion",
                           F.col("buyers").alias("set_buyers"),
                           F.col("holdout_buyers").alias("set_holdout_buyers"))


def set_buyers(sets: DataFrame, items: DataFrame, key: str = "CustomerID", item: str = "ProductID") -> DataFrame:
    """Baskets holding each set: (itemset, buyers, holdout_buyers) for distinct ``sets.itemset``.

    A basket holds a set when it holds every member: join the members to
    the basket items on the product, count hits per (set, basket) and keep
    full matches.
    """
    members = sets.select("itemset", F.size("itemset").alias("_k"), F.explode("itemset").alias(item))
    hits = (members.join(items.select(key, item, "held"), item, "inner")
            .groupBy("itemset", key).agg(F.count(F.lit(1)).alias("_hits"), F.max("_k").alias("_k"),
                                         F.max("held").alias("held")))
    return (hits.where(F.col("_hits") == F.col("_k"))
            .groupBy("itemset").agg(F.count(F.lit(1)).alias("buyers"),
                                    F.sum("held").cast("bigint").alias("holdout_buyers")))


def rule_counts_from_pairs(pairs: DataFrame) -> DataFrame:
    """Counts of both rules of every pair; ``pairs`` carries the buyers of its two products (``a_buyers`` ...)."""
    rule = lambda p, c: F.struct(F.col(p).alias("p"), F.col(c).alias("conclusion"), F.col(f"{p}_buyers").alias("n"),
                                 F.col(f"{p}_holdout_buyers").alias("hn"))
    return rule_counts_from_products(
        pairs.select("buyers", "holdout_buyers", F.explode(F.array(rule("a", "b"), rule("b", "a"))).alias("_r")))


def rule_counts_from_products(rules: DataFrame) -> DataFrame:
    """Counts of one-product rules: common ``buyers``, and ``_r`` with premise, conclusion and the premise's buyers."""
    return rules.select(
        F.array("_r.p").alias("premise"), "_r.conclusion",
        F.col("buyers").alias("correct"),
        (F.col("_r.n") - F.col("buyers")).alias("incorrect"),
        F.col("holdout_buyers").alias("holdout_correct"),
        (F.col("_r.hn") - F.col("holdout_buyers")).alias("holdout_incorrect"))


def rule_counts(itemsets: DataFrame, items: DataFrame, stats: DataFrame, key: str = "CustomerID",
                item: str = "ProductID") -> DataFrame:
    """Counts of every candidate rule of itemsets of any size.

    Premise buyers: one-product premises from ``stats``; longer premises
    from the mined itemsets when they were mined, else counted from
    ``items``.
    """
    rules = candidate_rules(itemsets)
    single = (rules.where(F.size("premise") == 1)
              .join(stats.select(F.array(F.col(item)).alias("premise"), F.col("buyers").alias("_p"),
                                 F.col("holdout_buyers").alias("_hp")), "premise", "inner"))
    longer = rules.where(F.size("premise") > 1)
    needed = longer.select(F.col("premise").alias("itemset")).distinct()
    mined = itemsets.select("itemset", "buyers", "holdout_buyers")
    found = needed.join(mined, "itemset", "inner")
    missing = needed.join(mined.select("itemset"), "itemset", "left_anti")
    premise_buyers = found.unionByName(set_buyers(missing, items, key, item)).select(
        F.col("itemset").alias("premise"), F.col("buyers").alias("_p"), F.col("holdout_buyers").alias("_hp"))
    counted = single.unionByName(longer.join(premise_buyers, "premise", "inner"))
    return counted.select(
        "premise", "conclusion",
        F.col("set_buyers").alias("correct"),
        (F.col("_p") - F.col("set_buyers")).alias("incorrect"),
        F.col("set_holdout_buyers").alias("holdout_correct"),
        (F.col("_hp") - F.col("set_holdout_buyers")).alias("holdout_incorrect"))


def with_confidence(counts: DataFrame) -> DataFrame:
    """Adds ``confidence`` and ``holdout_confidence`` (null when no holdout basket holds the premise)."""
    return (counts
            .withColumn("confidence", ratio(F.col("correct"), F.col("correct") + F.col("incorrect")))
            .withColumn("holdout_confidence",
                        ratio(F.col("holdout_correct"), F.col("holdout_correct") + F.col("holdout_incorrect"))))


def kept_rules(scored: DataFrame, min_confidence="0.4") -> DataFrame:
    """Rules whose confidence is strictly above ``min_confidence``, compared exactly."""
    return scored.where(ratio_above(F.col("correct"), F.col("correct") + F.col("incorrect"), min_confidence))


def with_lift_support(rules: DataFrame, stats: DataFrame, n_baskets: int, item: str = "ProductID") -> DataFrame:
    """Adds ``support`` (share of baskets holding the rule's itemset) and ``lift``.

    ``n_baskets`` is the number of baskets, a scalar of the run.
    """
    n = F.lit(n_baskets).cast("double")
    conclusion = stats.select(F.col(item).alias("conclusion"), F.col("buyers").alias("_c"))
    return (rules.join(conclusion, "conclusion", "inner")
            .withColumn("support", F.try_divide(F.col("correct").cast("double"), n))
            .withColumn("lift", F.try_divide(F.col("confidence"), F.try_divide(F.col("_c").cast("double"), n)))
            .drop("_c"))


def dense_triple_rule_counts(triples: DataFrame, pair_buyers: DataFrame) -> DataFrame:
    """Counts of the three rules of every kept triple, premise buyers from the held-pair counts.

    ``triples``: a < b < c codes with names and buyers; ``pair_buyers``:
    buyers of every held pair by codes.  A triple's two-item premise is held
    by every basket holding the triple, so its count is always present.
    """
    rules = triples.select(F.explode(F.array(
        F.struct(F.col("b").alias("p1"), F.col("c").alias("p2"), F.array("_b_name", "_c_name").alias("premise"),
                 F.col("_a_name").alias("conclusion")),
        F.struct(F.col("a").alias("p1"), F.col("c").alias("p2"), F.array("_a_name", "_c_name").alias("premise"),
                 F.col("_b_name").alias("conclusion")),
        F.struct(F.col("a").alias("p1"), F.col("b").alias("p2"), F.array("_a_name", "_b_name").alias("premise"),
                 F.col("_c_name").alias("conclusion")))).alias("_r"), "buyers", "holdout_buyers")
    premise = pair_buyers.select(F.col("a").alias("p1"), F.col("b").alias("p2"), F.col("buyers").alias("_p"),
                                 F.col("holdout_buyers").alias("_hp"))
    counted = rules.select("_r.*", "buyers", "holdout_buyers").join(premise, ["p1", "p2"], "inner")
    return counted.select(
        F.array_sort("premise").alias("premise"), "conclusion",
        F.col("buyers").alias("correct"), (F.col("_p") - F.col("buyers")).alias("incorrect"),
        F.col("holdout_buyers").alias("holdout_correct"),
        (F.col("_hp") - F.col("holdout_buyers")).alias("holdout_incorrect"))
