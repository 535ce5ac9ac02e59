"""The largest sets of products that enough baskets hold together.

The search goes down a tree of sets, and Spark counts a batch of its nodes in one pass over
the baskets.  A node has a head, the products that all sets below it
hold, and a tail, those that they may add.  Each pass counts the head with every further
product, and head and tail together: if they are common as a whole, nothing below needs a look.
Products that every buyer of the head holds join it at once, so a few large baskets with
many products in common do not lead through all their subsets.

The number of common products is at most the mean basket size divided by ``min_share``, and
the sets that are open or found depend on the same two numbers, not on the number of baskets.  That is what
the driver keeps; baskets stay in their partitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.session import materialise

#: Numbers that a pass counts for each of head and whole: nodes x common products.
COUNTS_PER_PASS = 1_000_000
#: Baskets that a task unfolds into a table of flags at a time.
BLOCK_ROWS = 4096


def _counts(baskets: DataFrame, heads: np.ndarray, wholes: np.ndarray, least: int) -> np.ndarray:
    """Buyers of each head, and of each whole, together with every product; 0 if fewer than ``least``."""
    nodes, width = heads.shape
    shared = baskets.sparkSession.sparkContext.broadcast(np.stack([heads, wholes]))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sets = shared.value.reshape(2 * nodes, width).astype(float)
        sizes, totals = sets.sum(axis=1), np.zeros((2 * nodes, width))
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                part = batch.iloc[start:start + BLOCK_ROWS]
                held = np.zeros((len(part), width))
                held[np.repeat(np.arange(len(part)), part["codes"].map(len)), np.concatenate(part["codes"].to_list())] = 1
                totals += (held @ sets.T == sizes).T.astype(float) @ (held * part["baskets"].to_numpy()[:, None])
        row, code = np.nonzero(totals)
        yield pd.DataFrame({"row": row, "code": code, "buyers": totals[row, code].astype(np.int64)})

    found = (baskets.mapInPandas(count, "row int, code int, buyers long").groupBy("row", "code")
             .agg(F.sum("buyers").alias("buyers")).where(F.col("buyers") >= least).toPandas())
    shared.unpersist()
    counts = np.zeros((2 * nodes, width), np.int64)
    counts[found["row"], found["code"]] = found["buyers"]
    return counts.reshape(2, nodes, width)


def largest_common_sets(items: DataFrame, min_share: float = 0.02, key: str = "CustomerID",
                        item: str = "ProductID") -> DataFrame:
    """products (ascending), n_products and buyers of each common set of two or more products that no other holds.

    A set is common if the baskets that hold all of it are at least ``min_share`` of all baskets, compared exactly.
    ``items`` has one row per basket and product; repeated rows count once.
    """
    spark = items.sparkSession
    items = materialise(items.select(F.col(key).alias("key"), F.col(item).alias("item")).distinct())
    share, of = Decimal(str(min_share)).as_integer_ratio()
    least = max(1, -(-items.select("key").distinct().count() * share // of))
    common = items.groupBy("item").count().where(F.col("count") >= least).orderBy("count", "item").collect()
    schema = "products array<string>, n_products int, buyers long"
    if len(common) < 2:
        return spark.createDataFrame([], schema)
    names, width = [r["item"] for r in common], len(common)
    codes = spark.createDataFrame(list(zip(names, range(width))), "item string, code int")
    baskets = materialise(items.join(F.broadcast(codes), "item").groupBy("key").agg(F.array_sort(F.collect_list("code")).alias("codes"))
                          .groupBy("codes").agg(F.count("*").alias("baskets")))

    each = np.arange(width)
    open_nodes = [(each == c, each > c) for c in each]
    found: list[tuple[np.ndarray, int]] = []
    while open_nodes:
        size = max(1, COUNTS_PER_PASS // width)
        batch, open_nodes = open_nodes[-size:], open_nodes[:-size]
        heads, tails = (np.stack(part) for part in zip(*batch))
        for head, tail, with_head, with_whole in zip(heads, tails, *_counts(baskets, heads, heads | tails, least)):
            buyers, whole = with_head[head][0], head | tail
            if (with_head[~whole] == buyers).any():
                continue  # every set below lies in a larger one with the same buyers, on another branch
            if with_whole[whole][0]:
                head, tail, with_head = whole, np.zeros(width, bool), with_whole
            else:
                always = tail & (with_head == buyers)
                head, tail = head | always, tail & ~always & (with_head > 0)
            if tail.any():
                order = np.flatnonzero(tail)
                for c in order[np.argsort(with_head[order], kind="stable")]:
                    tail = tail & (each != c)
                    open_nodes.append((head | (each == c), tail))
            elif head.sum() > 1 and not with_head[~head].any():
                found.append((head, int(with_head[head][0])))
    rows = [(sorted(names[c] for c in np.flatnonzero(head)), int(head.sum()), buyers) for head, buyers in found]
    return spark.createDataFrame(rows, schema)
