"""Approximate operators: sketches and samples that avoid exact pair counting.

* Distinct buyers per product come from theta sketches.  A sketch with
  ``2**lg_entries`` entries is exact below that many buyers, and its
  relative error above is about ``1 / sqrt(2**lg_entries)``.  Sketches are
  built with partial aggregation, so no (customer, product) shuffle is
  needed.
* Basket-size quantiles come from Spark's percentile sketch.
* Rule confidences and top pairs are estimated from a sample of each
  product's buyers that has the same size for every product, so nothing is
  left out because the data are large.  The buyers of the best pairs are then
  estimated over **all** baskets by intersecting theta sketches.
* A sample of customers keeps or drops each basket whole, by a hash of the id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.operators import baskets as B
from cobuy.operators.itemsets import dealt_pairs, product_codes, product_table
from cobuy.session import materialise

HASH_RANGE = 1 << 62


def product_buyer_sketches(purchases: DataFrame, key: str = "CustomerID", item: str = "ProductID",
                           lg_entries: int = 14) -> DataFrame:
    """(item, sketch): a theta sketch of each product's buyers."""
    return (purchases.where(F.col(key).isNotNull())
            .groupBy(item).agg(F.theta_sketch_agg(F.col(key), lg_entries).alias("sketch")))


def approx_product_buyers(purchases: DataFrame, key: str = "CustomerID", item: str = "ProductID",
                          lg_entries: int = 14) -> DataFrame:
    """(item, buyers_estimate): estimated distinct buyers per product."""
    return product_buyer_sketches(purchases, key, item, lg_entries).select(
        item, F.theta_sketch_estimate("sketch").cast("double").alias("buyers_estimate"))


def basket_size_quantiles(items: DataFrame, quantiles=(0.5, 0.9, 0.99, 1.0), accuracy: int = 10_000,
                          key: str = "CustomerID") -> DataFrame:
    """(q, n_items): approximate basket-size quantiles; q = 1.0 is the exact maximum.

    With ``accuracy`` A the rank error is at most N / A.
    """
    sizes = B.basket_sizes(items, key)
    inner = [q for q in quantiles if q < 1.0]
    stats = sizes.agg(F.percentile_approx("n_items", inner, accuracy).alias("_p"), F.max("n_items").alias("_max"))
    rows = [F.struct(F.lit(float(q)).alias("q"), F.col("_p")[i].alias("n_items")) for i, q in enumerate(inner)]
    rows += [F.struct(F.lit(1.0).alias("q"), F.col("_max").alias("n_items")) for q in quantiles if q >= 1.0]
    return stats.select(F.explode(F.array(*rows)).alias("_r")).select(
        "_r.q", F.col("_r.n_items").cast("int").alias("n_items"))


def in_sample(column, fraction: float, seed: int = 17):
    """True for ids whose hash falls below ``fraction``: a repeatable Bernoulli sample of ids."""
    bucket = F.pmod(F.xxhash64(column, F.lit(seed)), F.lit(HASH_RANGE))
    return bucket < F.lit(int(fraction * HASH_RANGE))


def sketch_pair_buyers(pairs: DataFrame, sketches: DataFrame, item: str = "ProductID") -> DataFrame:
    """Adds ``buyers_estimate`` to (a, b) rows: theta intersection of the two products' buyers."""
    sa = sketches.select(F.col(item).alias("a"), F.col("sketch").alias("_sa"))
    sb = sketches.select(F.col(item).alias("b"), F.col("sketch").alias("_sb"))
    return (pairs.join(sa, "a").join(sb, "b")
            .withColumn("buyers_estimate",
                        F.theta_sketch_estimate(F.theta_intersection("_sa", "_sb")).cast("double"))
            .drop("_sa", "_sb"))


def sampled_confidences(items: DataFrame, stats: DataFrame, buyers_per_premise: int, both_ways: bool = True,
                        key: str = "CustomerID", item: str = "ProductID") -> DataFrame:
    """(premise_item, conclusion, confidence_estimate, buyers_estimate) from a sample of each premise's buyers.

    ``stats``: buyers and ``is_seed`` of each product; a rule needs a seed on one side.  A product keeps the buyers
    whose hash lies below ``buyers_per_premise`` over its number of buyers, so about that many remain however large
    the data grow, and products with fewer buyers are exact.  A confidence c has a standard error of
    sqrt(c (1 - c) / buyers_per_premise) or less.  Without ``both_ways`` each pair of products comes once, with the
    rarer one as premise, whose sample tells most about the buyers of both.
    """
    codes = product_codes(stats, item)
    place = F.pmod(F.xxhash64(key), F.lit(HASH_RANGE)) / float(HASH_RANGE)
    drawn = materialise(items.join(product_table(codes, item, "buyers"), item).select(
        key, item, (place * F.col("buyers") <= buyers_per_premise).cast("int").alias("_drawn")))
    sampled = drawn.groupBy(item).agg(F.sum("_drawn").alias("_sampled"))
    known = materialise(codes.join(sampled, item).select("_code", item, "buyers", "is_seed", "_sampled"))
    both = (dealt_pairs(drawn, codes, key, item, owner="_drawn", both_ways=both_ways)
            .groupBy("part", "a", "b").agg(F.count(F.lit(1)).alias("_both")))
    premise = product_table(known, F.col("_code").alias("a"), F.col(item).alias("premise_item"), "buyers", "_sampled",
                            F.col("is_seed").alias("_p"))
    conclusion = product_table(known, F.col("_code").alias("b"), F.col(item).alias("conclusion"), F.col("is_seed").alias("_c"))
    return (both.join(premise, "a").join(conclusion, "b").where("_p = 1 or _c = 1")
            .select("premise_item", "conclusion", (F.col("_both") / F.col("_sampled")).alias("confidence_estimate"),
                    (F.col("_both") * F.col("buyers") / F.col("_sampled")).alias("buyers_estimate")))
