"""Baskets and product statistics built from purchases.

A basket is a customer's whole purchase history as a set of products.  The
mining operators work on *basket items*, one row per (customer, product),
rather than on basket arrays: rows shuffle evenly by both keys, while one
large account would put its whole array in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.operators.prepare import holdout_flag


def basket_items(purchases: DataFrame, key: str = "CustomerID", item: str = "ProductID",
                 holdout_excluded: tuple[int, int] | None = (0, 199)) -> DataFrame:
    """Distinct (basket, item) rows with the item's line count in that basket.

    Columns: ``<key>``, ``<item>``, ``lines`` (purchase lines of the item in
    the basket) and ``held`` (1 when the basket belongs to the holdout).
    """
    items = purchases.groupBy(key, item).agg(F.sum("Quantity").alias("lines"))
    if holdout_excluded is None or dict(purchases.dtypes)[key] == "string":
        held = F.lit(1)
    else:
        held = holdout_flag(F.col(key), holdout_excluded).cast("int")
    return items.withColumn("held", held)


def customer_baskets(items: DataFrame, key: str = "CustomerID", item: str = "ProductID") -> DataFrame:
    """One row per basket: ``items`` sorted ascending without repeats, and ``n_items``.

    A basket holds at most one row per catalogue product, so collecting it
    in one task is bounded by the catalogue, not by sales volume.
    """
    return (items.groupBy(key)
            .agg(F.array_sort(F.collect_list(item)).alias("items"))
            .withColumn("n_items", F.size("items")))


def product_stats(items: DataFrame, item: str = "ProductID") -> DataFrame:
    """Per product: ``Quantity`` (popularity, its purchase lines), ``buyers`` and ``holdout_buyers``."""
    return items.groupBy(item).agg(
        F.sum("lines").cast("bigint").alias("Quantity"),
        F.count(F.lit(1)).alias("buyers"),
        F.sum("held").cast("bigint").alias("holdout_buyers"))


def product_popularity(purchases: DataFrame, item: str = "ProductID") -> DataFrame:
    """Popularity of each product: the number of its purchase lines."""
    return purchases.groupBy(item).agg(F.sum("Quantity").cast("bigint").alias("Quantity"))


def basket_sizes(items: DataFrame, key: str = "CustomerID") -> DataFrame:
    """Number of distinct items per basket (``n_items``)."""
    return items.groupBy(key).agg(F.count(F.lit(1)).cast("int").alias("n_items"))


def basket_size_profile(items: DataFrame, key: str = "CustomerID") -> DataFrame:
    """Distribution of basket sizes and the product pairs each size class holds."""
    return (basket_sizes(items, key).groupBy("n_items")
            .agg(F.count(F.lit(1)).alias("n_customers"))
            .withColumn("pair_count",
                        F.expr("n_customers * (CAST(n_items AS BIGINT) * (n_items - 1) div 2)")))
