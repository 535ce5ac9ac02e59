"""Sale lines that remain after returns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def without_returns(sale_details: DataFrame, return_links: DataFrame) -> DataFrame:
    """``sale_details`` without return lines (quantity below 0) and the sale lines that they reverse.

    A sale line is reversed by any return linked to it, however few units came
    back.  Links from ordinary lines or to missing ones cancel nothing.  Lines of unknown quantity are sales.
    """
    is_return = F.coalesce(F.col("quantity") < 0, F.lit(False))
    returns = sale_details.where(is_return).select(F.col("id").alias("return_line_id"))
    reversed_lines = (return_links.where(F.col("sale_line_id").isNotNull()).join(returns, "return_line_id", "left_semi")
                      .select(F.col("sale_line_id").alias("id")).distinct())
    return sale_details.where(~is_return).join(reversed_lines, "id", "left_anti")
