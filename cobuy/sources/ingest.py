"""Ingest of raw sale-line files: declared schema, validation and quarantine.

Lines are read by the declared seven-column schema and de-duplicated by id
(repeated rows of one id are copies).  A line is bad when a key is null
(``null_key``), its sale is unknown (``unknown_sale``) or its stock row is
unknown (``unknown_stock``); the first failing test names the reason.  Good
lines are written unchanged to the clean table, bad ones with their reason
to the quarantine table, so every distinct id lands in exactly one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.schemas import SALE_DETAILS
from cobuy.session import materialise


def read_sale_lines(spark: SparkSession, path: str, file_format: str = "parquet") -> DataFrame:
    """Raw sale-line files at ``path`` read with the declared schema."""
    return spark.read.schema(SALE_DETAILS).format(file_format).load(path)


def validate_lines(lines: DataFrame, sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Distinct lines with ``reason`` (null for good lines)."""
    distinct = lines.distinct()
    sale_ids = sales.select(F.col("id").alias("_sale_id")).distinct()
    stock_ids = inventory.select(F.col("id").alias("_stock_id")).distinct()
    checked = (distinct.join(sale_ids, distinct["sales_master_id"] == sale_ids["_sale_id"], "left")
               .join(stock_ids, distinct["inventory_id"] == stock_ids["_stock_id"], "left"))
    reason = (F.when(F.col("sales_master_id").isNull() | F.col("inventory_id").isNull()
                     | F.col("item_id").isNull(), F.lit("null_key"))
              .when(F.col("_sale_id").isNull(), F.lit("unknown_sale"))
              .when(F.col("_stock_id").isNull(), F.lit("unknown_stock")))
    return checked.select(*SALE_DETAILS.fieldNames(), reason.alias("reason"))


def ingest_sale_lines(lines: DataFrame, sales: DataFrame, inventory: DataFrame, clean_path: str,
                      quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Validate ``lines``, write the clean and quarantine tables; returns both read back.

    The validated lines are checkpointed once so the two writes do not
    recompute the joins.
    """
    checked = validate_lines(lines, sales, inventory)
    checked = materialise(checked)
    checked.where(F.col("reason").isNull()).drop("reason").write.mode("errorifexists").parquet(clean_path)
    checked.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(quarantine_path)
    spark = lines.sparkSession
    return spark.read.schema(SALE_DETAILS).parquet(clean_path), spark.read.parquet(quarantine_path)
