"""Source tables read from a relational database through Spark's JDBC source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cobuy.sources.tables import SOURCE_TABLES, Sources


def scan_jdbc(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
              properties: dict | None = None, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """A table or query result from ``url``.

    For large tables give ``partition_column`` (numeric, e.g. the id) with
    bounds and ``num_partitions`` so that executors read ranges in parallel
    instead of one connection reading everything.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    # As a subquery, a query can be read in parallel too; the source's own option for queries forbids that.
    reader = reader.option("dbtable", table if query is None else f"({query}) AS result")
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def read_jdbc_sources(spark: SparkSession, url: str, properties: dict | None = None,
                      partitions: dict[str, tuple[str, int, int, int]] | None = None) -> Sources:
    """The five source tables from one database.

    ``partitions`` maps a table name to ``(column, lower, upper, n)`` for a
    parallel range read; other tables are read with one connection.
    """
    partitions = partitions or {}
    frames = []
    for name in SOURCE_TABLES:
        if name in partitions:
            column, low, high, n = partitions[name]
            frames.append(scan_jdbc(spark, url, name, properties=properties, partition_column=column,
                                    lower_bound=low, upper_bound=high, num_partitions=n))
        else:
            frames.append(scan_jdbc(spark, url, name, properties=properties))
    return Sources(*frames)
