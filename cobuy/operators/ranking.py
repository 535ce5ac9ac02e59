"""Ranking: gap-free ids in confidence order, and top-k selections.

Numbering with a window over the whole table would move every row into
one task.  ``number_rows`` instead range-partitions and sorts the rows,
materialises them with ``checkpoint()`` so partition contents are fixed,
counts rows per partition (one small row per partition), turns the counts
into offsets and adds each row's position inside its partition.  Only the
per-partition counts are broadcast, and their size is bounded by the
number of partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cobuy.session import materialise


def number_rows(df: DataFrame, order: tuple[Column, ...], id_col: str = "id") -> DataFrame:
    """``df`` with ``id_col`` = 1, 2, 3 ... in ``order`` (which must be a total order)."""
    # Partitioning by range reads its input twice, first to find the ranges, so the rows are computed and written before.
    ordered = materialise(materialise(df).repartitionByRange(*order).sortWithinPartitions(*order))
    positioned = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id())
    counts = positioned.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    local = F.col("_pos") - F.shiftleft(F.col("_pid").cast("bigint"), 33) + 1
    return (positioned.join(F.broadcast(offsets), "_pid", "inner")
            .withColumn(id_col, (F.col("_offset") + local).cast("bigint"))
            .drop("_pid", "_pos", "_offset"))


def top_n(df: DataFrame, n: int, order: tuple[Column, ...], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with ``rank_col`` 1..n (a bounded top-k)."""
    best = df.orderBy(*order).limit(n)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(df: DataFrame, group: str, n: int, order: tuple[Column, ...],
                    rank_col: str = "rank") -> DataFrame:
    """Up to ``n`` rows per ``group`` in ``order`` with ``rank_col`` 1..n."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= n)
