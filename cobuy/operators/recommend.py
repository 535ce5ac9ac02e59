"""Serving forms of the kept rules: per-customer suggestions and per-product lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.operators.ranking import top_n_per_group


def customer_suggestions(items: DataFrame, kept: DataFrame, n: int = 5, key: str = "CustomerID",
                         item: str = "ProductID") -> DataFrame:
    """Up to ``n`` products per customer suggested by kept one-product-premise rules.

    A rule applies when the customer bought its premise and not its
    conclusion; a product's score is its best applying confidence.  The
    rules are joined to the basket items on the premise product (an
    equi-join), so work is proportional to the rules that fire.
    """
    rules = kept.where(F.size("premise") == 1).select(
        F.col("premise")[0].alias("_premise"), F.col("conclusion").alias(item), "confidence")
    bought = items.select(key, F.col(item).alias("_premise"))
    fired = bought.join(rules, "_premise", "inner")
    fresh = fired.join(items.select(key, item), [key, item], "left_anti")
    scored = fresh.groupBy(key, item).agg(F.max("confidence").alias("score"))
    ranked = top_n_per_group(scored, key, n, (F.desc("score"), F.asc(item)))
    return ranked.select(key, "rank", item, "score")


def also_bought(kept: DataFrame, n: int = 5, item: str = "ProductID") -> DataFrame:
    """For each premise product, its ``n`` best conclusions by confidence."""
    rules = kept.where(F.size("premise") == 1).select(
        F.col("premise")[0].alias(item), F.col("conclusion").alias("also_bought"), "confidence")
    ranked = top_n_per_group(rules, item, n, (F.desc("confidence"), F.asc("also_bought")))
    return ranked.select(item, "rank", "also_bought", "confidence")
