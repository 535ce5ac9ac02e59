"""CSV snapshots with a header line, read back with a declared schema.

Strings keep leading and trailing spaces, quotes and commas: values are
always quoted on write and nothing is trimmed or turned into null on read
except true nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_NULL = "\u0000NULL\u0000"

_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": _NULL,
    "emptyValue": "",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder with one header line per file."""
    writer = df.write.mode("errorifexists")
    for key, value in _OPTIONS.items():
        if key not in ("multiLine",):
            writer = writer.option(key, value)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by ``write_csv`` with the declared ``schema``."""
    reader = spark.read.schema(schema).option("mode", "FAILFAST")
    for key, value in _OPTIONS.items():
        if key not in ("quoteAll",):
            reader = reader.option(key, value)
    return reader.csv(path)


def csv_roundtrip(df: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Snapshot ``df`` at ``path`` and reload it with ``schema``."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, schema)
