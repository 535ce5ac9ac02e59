"""Groups of linked items: connected components of a graph that may be large."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.session import materialise


def linked_groups(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(``item``, ``group_id``): the smallest item that chains of links join to each linked item.

    Every item keeps a label, at first its own name.  A round takes the smallest label
    among an item and its neighbours, and then the label of that label, which halves the way that is left on
    long chains.  Only the items and their labels are written anew in each round.
    """
    both = materialise(links.select(F.col(a).alias("item"), F.col(b).alias("_other"))
                       .unionByName(links.select(F.col(b).alias("item"), F.col(a).alias("_other"))).distinct())
    labels = materialise(both.groupBy("item").agg(F.min("_other").alias("_least"))
                         .select("item", F.least("item", "_least").alias("group_id")))
    while True:
        near = (both.join(labels.select(F.col("item").alias("_other"), F.col("group_id").alias("_label")), "_other")
                .groupBy("item").agg(F.min("_label").alias("_label")))
        lower = labels.join(near, "item").select("item", "group_id", F.least("group_id", "_label").alias("_label"))
        of_label = labels.select(F.col("item").alias("_label"), F.col("group_id").alias("_further"))
        after = materialise(lower.join(of_label, "_label").select(
            "item", F.least("_label", "_further").alias("group_id"),
            (F.least("_label", "_further") < F.col("group_id")).alias("changed")))
        labels = after.drop("changed")
        if after.where("changed").isEmpty():
            return labels
