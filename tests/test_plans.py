"""Plan checks: mining stays on equi-joins and built-in expressions, scans are pruned."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from cobuy.plans.mining import mine
from cobuy.operators.prepare import sales_lines
from cobuy.operators.ranking import number_rows
from cobuy.sources.tables import read_sources

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def test_mining_has_no_nested_loops_or_python(spark, data_root):
    m = mine(read_sources(spark, f"{data_root}/sf0.001"))
    for stage in (m.pairs, m.scored, m.kept):
        text = plan_text(stage)
        for name in FORBIDDEN:
            assert name not in text, name


def test_scan_reads_only_needed_columns(spark, data_root):
    text = plan_text(sales_lines(read_sources(spark, f"{data_root}/sf0.001")))
    detail_scan = [line for line in text.splitlines() if "ReadSchema" in line and "item_id" in line]
    assert detail_scan, text
    assert "unit_price" not in detail_scan[0] and "created_at" not in detail_scan[0]
    assert "PushedFilters: [IsNotNull(sales_master_id), IsNotNull(inventory_id)]" in text


def test_ranking_computes_its_rows_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def note(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    rows = spark.range(0, 1000, 1, 4).mapInPandas(note, "id long")
    ranked = number_rows(rows, (F.desc("id"),), "place")
    assert ranked.where("id + place = 1000").count() == 1000
    assert computed.value == 1000
