"""Shared fixtures: one local Spark session, the test-data folder and a golden fixture."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timezone

import pytest

from cobuy import schemas
from cobuy.session import local_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = local_session("cobuy-tests", cores=8, shuffle_partitions=8, checkpoint_dir=f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (environment variable TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture()
def scratch(spark) -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


T0 = datetime(2025, 3, 1, 12, 0, 0, tzinfo=timezone.utc)


def golden_tables() -> dict[str, list[tuple]]:
    """A hand-traced miniature of the five source tables.

    Contacts 1-5 carry customer numbers 10, 20, 300, 400, 500; contact 6 has
    none.  Stock 7 is a delivery charge, 8 points at a colour code, 9 has no
    category.  Sale 8 names a missing contact and one line names missing
    stock 99.  Customer 500 buys on two sales.  Product C is on two lines of
    sale 1.
    """
    contacts = [(1, 10), (2, 20), (3, 300), (4, 400), (5, 500), (6, None)]
    lookup = [(1, "category_code", "TOYS"), (2, "category_code", "DELIVERY"), (3, "colour", "RED")]
    inventory = [(1, "A", 1, "Alpha"), (2, "B", 1, "Bravo"), (3, "C", 1, "Charlie"), (4, "D", 1, "Delta"),
                 (5, "E", 1, "Echo"), (6, "F", 1, "Foxtrot"), (7, "SHIP", 2, "Shipping"),
                 (8, "X", 3, "Wrong lookup key"), (9, "Y", None, "No category")]
    sales = [(1, "S1", 1), (2, "S2", 2), (3, "S3", 3), (4, "S4", 4), (5, "S5", 5), (6, "S6", 5), (7, "S7", 6),
             (8, "S8", 99)]
    lines = [(1, 1, "A", 1.0), (1, 2, "B", 1.0), (1, 3, "C", 1.0), (1, 3, "C", 1.0), (1, 7, "SHIP", 1.0),
             (2, 1, "A", 1.0), (2, 2, "B", 1.0), (2, 6, "F", 1.0), (2, 8, "X", 1.0),
             (3, 1, "A", 1.0), (3, 4, "D", 50.0), (3, 5, "E", 1.0),
             (4, 1, "A", 1.0), (4, 6, "F", 1.0), (4, 9, "Y", 1.0), (4, 99, "Z", 1.0),
             (5, 1, "A", 1.0), (6, 6, "F", 1.0), (7, 1, "A", 1.0), (8, 1, "A", 1.0)]
    return {
        "contacts_master": [(i, n, f"Contact {i}", "customer", T0) for i, n in contacts],
        "lookup_master": [(i, k, v, True) for i, k, v in lookup],
        "inventory_master": [(i, code, cat, desc, 1.0, T0) for i, code, cat, desc in inventory],
        "sales_master": [(i, num, cust, T0, "POSTED") for i, num, cust in sales],
        "sale_details": [(n + 1, sale, stock, item, qty, 2.5, T0) for n, (sale, stock, item, qty) in enumerate(lines)],
        "published_rules": [(1, "A", "B", "2025-01-01 00:00:00", "2025-12-29 00:00:00"),
                            (2, "B", "A", "2025-02-01 00:00:00", "2025-12-29 00:00:00"),
                            (3, "B", "A", "2024-12-01 00:00:00", "2025-12-29 00:00:00")],
    }


def write_tables(spark, folder: str, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.SOURCE_SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="session")
def golden_dir(spark) -> str:
    return write_tables(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/golden", golden_tables())
