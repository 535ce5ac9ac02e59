"""Counts of confident pair rules, without counting every pair of very large baskets.

One walk-in account can hold most pairs of all baskets, and nearly all of them are
held by no other customer.  So the largest baskets are not turned into pairs:
each product carries the list of those that hold it, and two products share
as many of them as their lists have in common.

A rule above a confidence needs more common baskets than that share of its premise's buyers.
If the large baskets alone can't give that many, premise and conclusion meet in another basket, and
the pairs of the other baskets name every such rule.  The remaining premises, mostly products with one or two
buyers, are counted through all baskets that hold them.  Together that is every rule, with exact counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.functions.fractions import ratio_above
from cobuy.operators import itemsets as I
from cobuy.operators.rules import rule_counts_from_products
from cobuy.session import materialise

#: Longest list of large baskets that a product carries; baskets beyond these are counted like all others.
MAX_LARGE_BASKETS = 1_000


def large_baskets(items: DataFrame, min_items: int, key: str = "CustomerID") -> DataFrame:
    """(key, ``_basket``): the largest baskets of at least ``min_items`` products, numbered."""
    sizes = items.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_items)
    return materialise(sizes.orderBy(F.desc("_n"), F.asc(key)).limit(MAX_LARGE_BASKETS)
                       .select(key, F.monotonically_increasing_id().alias("_basket")))


def _with_large_baskets(codes: DataFrame, items: DataFrame, large: DataFrame, min_confidence, key: str, item: str) -> DataFrame:
    """``codes`` with the large baskets that hold each product; ``in_large`` is 1 where these alone can give a kept rule."""
    holders = (items.join(F.broadcast(large), key).groupBy(item)
               .agg(F.collect_list("_basket").alias("large"),
                    F.collect_list(F.when(F.col("held") == 1, F.col("_basket"))).alias("held_large")))
    none = F.array().cast("array<bigint>")
    marked = codes.join(holders, item, "left").withColumns(
        {"large": F.coalesce("large", none), "held_large": F.coalesce("held_large", none)})
    return materialise(marked.withColumn("in_large", ratio_above(F.size("large"), F.col("buyers"), min_confidence).cast("int")))


def confident_rule_counts(items: DataFrame, codes: DataFrame, large: DataFrame, min_confidence, min_support: int = 1,
                          key: str = "CustomerID", item: str = "ProductID", pairs_per_task: int | None = None) -> DataFrame:
    """The counts of ``rules.rule_counts_from_pairs`` for at least the rules above ``min_confidence``.

    ``codes``: the table of ``itemsets.product_codes``; ``large``: the table of ``large_baskets``.
    """
    marked = _with_large_baskets(codes, items, large, min_confidence, key, item)
    counts = ("buyers", "holdout_buyers")
    side = lambda name, *more: I.product_table(marked, F.col("_code").alias(name), F.col(item).alias(f"{name}_item"), *(
        F.col(c).alias(f"{name}_{c}") for c in (*counts, "is_seed", *more)))
    held = (F.count(F.lit(1)).alias("buyers"), F.sum("held").alias("holdout_buyers"))
    supported = F.col("buyers") * (F.col("a_is_seed") + F.col("b_is_seed")) >= F.greatest(F.lit(1), F.lit(min_support))

    others = items.join(F.broadcast(large), key, "left_anti")
    lists = ("large", "held_large", "in_large")
    shared = lambda c: F.size(F.array_intersect(f"a_{c}", f"b_{c}"))
    # Most pairs fail even if all large baskets of one product held the other; only the rest compare their lists.
    most = F.col("buyers") + F.least(F.size("a_large"), F.size("b_large"))
    met = (I.dealt_pairs(others, marked, key, item, ("held",), pairs_per_task=pairs_per_task).groupBy("part", "a", "b").agg(*held)
           .join(side("a", *lists), "a").join(side("b", *lists), "b")
           .where(ratio_above(most, F.least("a_buyers", "b_buyers"), min_confidence))
           .withColumns({"buyers": F.col("buyers") + shared("large"), "holdout_buyers": F.col("holdout_buyers") + shared("held_large")})
           .where(supported & ratio_above(F.col("buyers"), F.least("a_buyers", "b_buyers"), min_confidence)))
    rule = lambda p, c: F.struct(F.col(f"{p}_item").alias("p"), F.col(f"{c}_item").alias("conclusion"), F.col(f"{p}_buyers").alias("n"),
                                 F.col(f"{p}_holdout_buyers").alias("hn"), F.col(f"{p}_in_large").alias("in_large"))
    both = met.select(*counts, F.explode(F.array(rule("a", "b"), rule("b", "a"))).alias("_r")).where("_r.in_large = 0")

    whole = (I.dealt_pairs(items, marked, key, item, ("held",), pairs_per_task=pairs_per_task, owner="in_large", both_ways=True)
             .groupBy("part", "a", "b").agg(*held).join(side("a", "in_large"), "a").join(side("b"), "b").where(supported))
    return rule_counts_from_products(both).unionByName(rule_counts_from_products(
        whole.select(*counts, F.struct(F.col("a_item").alias("p"), F.col("b_item").alias("conclusion"), F.col("a_buyers").alias("n"),
                                       F.col("a_holdout_buyers").alias("hn")).alias("_r"))))
