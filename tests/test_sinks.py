"""Publishing sinks and CSV snapshots."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T
from cobuy.sources.csv import csv_roundtrip

ROWS = [(1, "A", "B", "2026-01-05 00:00:00", "2026-01-05 00:00:00"),
        (2, "B", "A", "2026-01-05 00:00:00", "2026-01-05 00:00:00")]


def test_csv_roundtrip_keeps_strings_exactly(spark, scratch):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("code", T.StringType())])
    # Made-up product codes with awkward characters.
    rows = [(1, " AB12-3 "), (2, 'say "hi", then'), (3, "line\nbreak"), (4, "ünï©ødé"), (5, ""), (6, None),
            (7, "NULL"), (8, "a,b")]
    back = csv_roundtrip(spark.createDataFrame(rows, schema), f"{scratch}/csv", schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
