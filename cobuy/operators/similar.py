"""A recommendation model learned from baskets: products are close when the same customers hold them.

The similarity of two products is their common buyers over the geometric mean of
their buyers.  Only the nearest neighbours of each product are kept, so
suggesting costs neighbours x basket items, whatever the number of product pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cobuy.operators.itemsets import dealt_pairs, product_table
from cobuy.operators.ranking import number_rows, top_n_per_group
from cobuy.session import materialise

#: Similarities are summed as whole numbers of this fraction, so scores don't depend on the order of rows.
UNIT = 1 << 40


def product_neighbours(pairs: DataFrame, stats: DataFrame, neighbours: int = 10, item: str = "ProductID") -> DataFrame:
    """(item, neighbour, similarity): the ``neighbours`` most similar products of each product.

    ``pairs``: a, b and buyers of each pair held together; ``stats``: buyers of each product.
    """
    buyers = stats.select(F.col(item).alias("_p"), F.col("buyers").alias("_n"))
    rated = (pairs.select("a", "b", "buyers")
             .join(buyers.select(F.col("_p").alias("a"), F.col("_n").alias("_na")), "a")
             .join(buyers.select(F.col("_p").alias("b"), F.col("_n").alias("_nb")), "b")
             .withColumn("similarity", F.col("buyers") / F.sqrt(F.col("_na").cast("double") * F.col("_nb"))))
    both = rated.select(F.col("a").alias(item), F.col("b").alias("neighbour"), "similarity").unionByName(
        rated.select(F.col("b").alias(item), F.col("a").alias("neighbour"), "similarity"))
    return top_n_per_group(both, item, neighbours, (F.desc("similarity"), F.asc("neighbour"))).drop("rank")


def basket_neighbours(items: DataFrame, stats: DataFrame, neighbours: int = 10, key: str = "CustomerID",
                      item: str = "ProductID") -> DataFrame:
    """What ``product_neighbours`` gives for all pairs of the baskets that hold a seed, without a table of these pairs.

    ``items``: distinct (key, item) rows; ``stats``: buyers, ``is_seed`` and ``_code`` of each product.  Pairs are
    made both ways, so that all pairs of a product are in one task and only its neighbours leave it.
    """
    side = lambda code, name, n: product_table(stats, F.col("_code").alias(code), F.col(item).alias(name), F.col("buyers").alias(n),
                                               F.col("is_seed").alias(f"_{code}"))
    pairs = dealt_pairs(items.withColumn("_any", F.lit(1)), stats, key, item, owner="_any", both_ways=True)
    rated = (pairs.groupBy("part", "a", "b").agg(F.count(F.lit(1)).alias("_both"))
             .join(side("a", item, "_na"), "a").join(side("b", "neighbour", "_nb"), "b").where("_a = 1 or _b = 1")
             .withColumn("similarity", F.col("_both") / F.sqrt(F.col("_na").cast("double") * F.col("_nb"))))
    nearest = Window.partitionBy("part", "a").orderBy(F.desc("similarity"), F.asc("neighbour"))
    return (rated.withColumn("_rank", F.row_number().over(nearest)).where(F.col("_rank") <= neighbours)
            .select(item, "neighbour", "similarity"))


def most_bought_missing(items: DataFrame, stats: DataFrame, n: int = 5, key: str = "CustomerID",
                        item: str = "ProductID") -> DataFrame:
    """(key, rank, item): for each basket the ``n`` products with the most buyers that it lacks.

    Among the first ``size + n`` products at least ``n`` are missing from a basket of that size, so no
    basket is compared with the whole catalogue.
    """
    ranked = materialise(number_rows(stats.select(item, "buyers"), (F.desc("buyers"), F.asc(item)), "_place")
                         .select(item, F.col("_place").cast("int").alias("_place")))
    held = items.join(ranked, item).groupBy(key).agg(F.collect_list("_place").alias("_held"))
    missing = held.select(key, F.posexplode(F.slice(
        F.array_except(F.sequence(F.lit(1), F.size("_held") + n), F.col("_held")), 1, n)).alias("_at", "_place"))
    return missing.join(ranked, "_place").select(key, (F.col("_at") + 1).alias("rank"), item)


def similar_suggestions(items: DataFrame, neighbours: DataFrame, stats: DataFrame, n: int = 5,
                        popularity_weight: float = 0.1, key: str = "CustomerID", item: str = "ProductID") -> DataFrame:
    """(key, rank, item, score): for each basket the ``n`` best-scored products that it lacks.

    The score sums the similarities to the products of the basket and adds ``popularity_weight`` times the
    share of the buyers of the most bought product, so products without a similar one in the basket are
    ranked by their buyers.  A basket gets fewer than ``n`` products only if it lacks fewer.
    """
    # Candidates outnumber basket items by the neighbours of each product, so they are made, summed and ranked where
    # the rows of their basket are; only the best of each basket move on.  Numbers stand for products until then.
    most = stats.agg(F.max("buyers")).first()[0] or 1
    products = materialise(stats.select(item, (F.col("buyers") * F.lit(popularity_weight / most)).alias("_share"),
                                        F.monotonically_increasing_id().alias("_id")))
    near = (neighbours.join(product_table(products, F.col(item).alias("neighbour"), "_id"), "neighbour")
            .groupBy(item).agg(F.collect_list(F.struct("_id", (F.col("similarity") * UNIT).cast("bigint").alias("_near"))).alias("_close")))
    close = materialise(products.select(item, "_id").join(near, item, "left").select(item, F.concat(
        F.array(F.struct("_id", F.lit(None).cast("bigint").alias("_near"))), F.coalesce("_close", F.array())).alias("_close")))
    found = (items.select(key, item).repartition(key).join(product_table(close, item, "_close"), item)
             .select(key, F.inline("_close")).groupBy(key, "_id")
             .agg(F.sum("_near").alias("_near"), F.count_if(F.col("_near").isNull()).alias("_held")).where("_held = 0"))
    score = (F.col("_near") / UNIT + F.col("_share")).alias("score")
    order = (F.desc("score"), F.asc(item))
    best = top_n_per_group(found.join(product_table(products, "_id", item, "_share"), "_id").select(key, item, score), key, n, order)
    popular = (most_bought_missing(items, stats, n, key, item).join(product_table(products, item, "_share"), item)
               .select(key, item, (F.lit(0) / UNIT + F.col("_share")).alias("score")))
    scored = best.drop("rank").unionByName(popular).groupBy(key, item).agg(F.max("score").alias("score"))
    return top_n_per_group(scored, key, n, order).select(key, "rank", item, "score")
