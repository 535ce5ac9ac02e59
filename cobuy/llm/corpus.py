"""Reading corpus tables and assigning documents to evaluation folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows that may be broadcast: 2 million of up to 40 bytes are 80 MB.
BROADCAST_ROWS = 2_000_000


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """``rows``, marked for a broadcast join if there are few enough; more are shuffled.

    For written tables of a few short columns, which are cheap to count.
    """
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def fold(doc_id: Column | str, folds: int) -> Column:
    """The fold of a document, 0 to ``folds`` - 1, from the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds
