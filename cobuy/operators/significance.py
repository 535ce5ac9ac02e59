"""Pairs of products that meet in more baskets than chance explains."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.functions.chance import log10_chance
from cobuy.session import materialise


def significant_counts(pairs: DataFrame, n_products: int, n_baskets: int, max_false_share: float = 0.05) -> DataFrame:
    """buyers, low, high and log10_p of the pairs that are not due to chance.

    ``pairs`` holds every pair found together in a basket with the buyers of both, of ``a`` and of ``b``.  Among
    the pairs accepted, a share of at most ``max_false_share`` is expected to be due to chance (Benjamini and
    Hochberg, 1995); pairs never found together count as tested too.  Chances depend on three counts alone, the
    buyers of both and the ``low`` and ``high`` number of buyers of the two products, so each
    combination of counts is computed once and stands for all its pairs.
    """
    chances = materialise(
        pairs.groupBy("buyers", F.least("a_buyers", "b_buyers").alias("low"), F.greatest("a_buyers", "b_buyers").alias("high"))
        .agg(F.count(F.lit(1)).alias("_pairs"))
        .withColumn("log10_p", log10_chance(F.col("buyers"), F.col("low"), F.col("high"), n_baskets)))
    tested = n_products * (n_products - 1) // 2
    # With r pairs accepted, chances up to r / tested of the allowed share pass; lower r until it agrees with itself.
    limit, accepted = 0.0, tested
    while accepted and max_false_share < 1:
        limit = math.log10(max_false_share) + math.log10(accepted) - math.log10(tested)
        passed = chances.where(F.col("log10_p") <= limit).agg(F.sum("_pairs")).first()[0] or 0
        if passed == accepted:
            break
        accepted = passed
    return chances.where((F.col("log10_p") <= limit) & F.lit(accepted > 0)).drop("_pairs")


def significant_pairs(pairs: DataFrame, products: DataFrame, n_baskets: int, max_false_share: float = 0.05,
                      item: str = "ProductID") -> DataFrame:
    """a, b, buyers and log10_p of the pairs that ``significant_counts`` accepts.

    ``pairs`` holds a, b and buyers of every pair found together, ``products`` the buyers of each product.
    """
    side = lambda name: products.select(F.col(item).alias(name), F.col("buyers").alias(f"{name}_buyers"))
    counted = pairs.select("a", "b", "buyers").join(side("a"), "a").join(side("b"), "b")
    found = significant_counts(counted, products.count(), n_baskets, max_false_share)
    return (counted.withColumn("low", F.least("a_buyers", "b_buyers")).withColumn("high", F.greatest("a_buyers", "b_buyers"))
            .join(found, ["buyers", "low", "high"]).select("a", "b", "buyers", "log10_p"))
