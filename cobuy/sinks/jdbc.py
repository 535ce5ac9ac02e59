"""Rules tables in a relational database through Spark's JDBC data source.

The three load forms of the weekly job map to Spark's JDBC writer:

* replace: drop and recreate the table from the DataFrame's schema;
* truncate-reload: empty the table keeping its definition, then insert;
* append: insert rows in batches of ``batchsize`` without touching others.

Spark writes each partition in its own transaction, so a JDBC overwrite is
not atomic for readers.  ``staged_replace`` loads a staging table first and
then swaps it in with one statement of the database's own DDL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def replace(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Drop and recreate ``table`` with exactly the rows and columns of ``df``."""
    df.write.mode("overwrite").option("truncate", "false").jdbc(url, table, properties=properties or {})


def truncate_reload(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Empty ``table`` keeping its definition, then insert the rows of ``df``."""
    df.write.mode("overwrite").option("truncate", "true").jdbc(url, table, properties=properties or {})


def append(df: DataFrame, url: str, table: str, properties: dict | None = None, batchsize: int = 10_000) -> None:
    """Insert the rows of ``df`` into ``table`` in batches."""
    df.write.mode("append").option("batchsize", str(batchsize)).jdbc(url, table, properties=properties or {})


def read(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Read ``table`` (or a ``(SELECT ...) t`` subquery) back."""
    return spark.read.jdbc(url, table, properties=properties or {})


def execute(spark: SparkSession, url: str, statement: str, properties: dict | None = None) -> None:
    """Run one DDL statement on the database through the JVM's JDBC driver."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in (properties or {}).items():
        props.setProperty(key, str(value))
    connection = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        statement_obj = connection.createStatement()
        statement_obj.execute(statement)
        statement_obj.close()
    finally:
        connection.close()


def staged_replace(df: DataFrame, url: str, table: str, swap_statement: str,
                   properties: dict | None = None) -> None:
    """Load ``<table>_staging`` completely, then run ``swap_statement`` to switch tables.

    ``swap_statement`` is the database's atomic rename, for example on
    MySQL ``RENAME TABLE rules TO rules_old, rules_staging TO rules``.
    """
    replace(df, url, f"{table}_staging", properties)
    execute(df.sparkSession, url, swap_statement, properties)
