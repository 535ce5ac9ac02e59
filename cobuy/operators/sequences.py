"""Pairs of products in time order: who bought one and, in a later sale, the other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.functions.fractions import ratio, ratio_above
from cobuy.operators.itemsets import flagged_pairs
from cobuy.session import materialise


def later_purchases(lines: DataFrame, min_lines: int = 1, min_confidence="0.4", key: str = "CustomerID",
                    item: str = "ProductID", time: str = "sale_date") -> DataFrame:
    """first_bought, later_bought, buyers, followers and confidence of follow-up rules.

    A product follows another when its last sale to the customer is later than the first sale of the other,
    so one row per customer and product with these two times is all that pairs need, and each pair
    is made once for both directions.  Pairs need a product on more than ``min_lines`` lines.
    """
    spans = materialise(lines.groupBy(key, item).agg(F.count(F.lit(1)).alias("_lines"), F.min(time).alias("first"),
                                                     F.max(time).alias("last")))
    products = materialise(spans.groupBy(item).agg(F.sum("_lines").alias("_lines"), F.count(F.lit(1)).alias("buyers"))
                           .select(item, "buyers", (F.col("_lines") > min_lines).cast("int").alias("is_seed"))
                           .withColumn("_code", F.monotonically_increasing_id()))
    coded = spans.join(products.select(item, "_code", "is_seed"), item).select(
        key, F.col("_code").alias(item), "is_seed", "first", "last")
    counts = (flagged_pairs(coded, key, item, item_columns=("first", "last")).groupBy("a", "b")
              .agg(F.count_if(F.col("b_last") > F.col("a_first")).alias("_ab"),
                   F.count_if(F.col("a_last") > F.col("b_first")).alias("_ba")))
    rules = counts.select(F.explode(F.array(
        F.struct(F.col("a").alias("x"), F.col("b").alias("y"), F.col("_ab").alias("followers")),
        F.struct(F.col("b").alias("x"), F.col("a").alias("y"), F.col("_ba").alias("followers")))).alias("_r")).select("_r.*")
    first = products.select(F.col("_code").alias("x"), F.col(item).alias("first_bought"), "buyers")
    later = products.select(F.col("_code").alias("y"), F.col(item).alias("later_bought"))
    kept = rules.join(first, "x").where(ratio_above(F.col("followers"), F.col("buyers"), min_confidence))
    return kept.join(later, "y").select("first_bought", "later_bought", "buyers", "followers",
                                        ratio(F.col("followers"), F.col("buyers")).alias("confidence"))
