"""Source tables of the basket job, read with declared schemas.

The job reads five ERP tables (sale lines, sale headers, contacts, stock rows
and code lists) and, for merges and diffs, the rules table published by the
previous run.  Reading by a declared schema keeps types stable whatever the
files were written with, and lets Parquet prune columns and push filters.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from cobuy.schemas import SOURCE_SCHEMAS

SOURCE_TABLES = ("sale_details", "sales_master", "contacts_master", "inventory_master", "lookup_master")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table ``<folder>/<name>.parquet`` read with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Sources:
    """The five source tables of one run."""

    sale_details: DataFrame
    sales_master: DataFrame
    contacts_master: DataFrame
    inventory_master: DataFrame
    lookup_master: DataFrame

    def with_details(self, sale_details: DataFrame) -> "Sources":
        return replace(self, sale_details=sale_details)

    def with_sales(self, sales_master: DataFrame) -> "Sources":
        return replace(self, sales_master=sales_master)

    def with_contacts(self, contacts_master: DataFrame) -> "Sources":
        return replace(self, contacts_master=contacts_master)


def read_sources(spark: SparkSession, folder: str) -> Sources:
    """The five source tables stored as Parquet under ``folder``."""
    return Sources(*(read_table(spark, folder, name) for name in SOURCE_TABLES))


def read_published_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The rules table published by the previous run, stored under ``folder``."""
    return read_table(spark, folder, "published_rules")
