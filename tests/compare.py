"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime

import duckdb

TABLES = ("sale_details", "sales_master", "contacts_master", "inventory_master", "lookup_master",
          "published_rules", "return_links", "contact_merges")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        if os.path.exists(f"{folder}/{name}.parquet"):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, cursor.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return value


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def compare(df, folder: str, sql: str) -> tuple[bool, str]:
    """Multiset comparison of a DataFrame's rows with the statement's rows (same column order)."""
    columns, expected = duckdb_rows(folder, sql)
    got = df.collect()
    if [c.lower() for c in df.columns] != [c.lower() for c in columns]:
        return False, f"columns differ: {df.columns} vs {columns}"
    a, b = normalise(got), normalise(expected)
    if a == b:
        return True, f"{len(got)} rows equal"
    only_spark = list((a - b).elements())[:3]
    only_duck = list((b - a).elements())[:3]
    return False, f"spark {len(got)} rows, duckdb {len(expected)}; only spark {only_spark}; only duckdb {only_duck}"
