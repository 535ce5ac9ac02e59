"""Evaluations on later purchases, the similarity model and the refresh from stored counts."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from cobuy.functions.fractions import fraction_digits
from cobuy.operators.similar import most_bought_missing, product_neighbours, similar_suggestions
from cobuy.plans import evaluation
from cobuy.sources.tables import read_sources

RUN = datetime(2026, 1, 5, tzinfo=timezone.utc)
ITEMS = "CustomerID long, ProductID string"


def test_hits_need_a_suggested_product_bought_later(spark):
    suggested = spark.createDataFrame([(1, "A"), (1, "B"), (2, "A"), (3, "C")], ITEMS)
    later = spark.createDataFrame([(1, "B"), (1, "A"), (2, "C"), (9, "A")], ITEMS)
    assert tuple(evaluation.hit_rate(suggested, later).first()) == (3, 2, 1, 0.5)
    assert tuple(evaluation.hit_rate(suggested, later.limit(0)).first()) == (3, 0, 0, None)


def test_missing_products_come_by_their_buyers(spark):
    items = spark.createDataFrame([(1, "A"), (1, "C"), (2, "B"), (3, "A"), (3, "B"), (3, "C"), (3, "D")], ITEMS)
    stats = items.groupBy("ProductID").agg(F.count("*").alias("buyers"))
    found = {(r.CustomerID, r.rank): r.ProductID for r in most_bought_missing(items, stats, 2).collect()}
    assert found == {(1, 1): "B", (1, 2): "D", (2, 1): "A", (2, 2): "C"}


def test_similar_products_come_first_and_others_fill_up(spark):
    baskets = {1: "AB", 2: "AB", 3: "A", 4: "CD", 5: "CD", 6: "C", 7: "E"}
    items = spark.createDataFrame([(k, p) for k, held in baskets.items() for p in held], ITEMS)
    stats = items.groupBy("ProductID").agg(F.count("*").alias("buyers"))
    pairs = spark.createDataFrame([("A", "B", 2), ("C", "D", 2)], "a string, b string, buyers long")
    found = similar_suggestions(items, product_neighbours(pairs, stats), stats, 3)
    ranked = {(r.CustomerID, r.rank): r.ProductID for r in found.collect()}
    assert [ranked[3, n] for n in (1, 2, 3)] == ["B", "C", "D"]
    assert [ranked[6, n] for n in (1, 2, 3)] == ["D", "A", "B"]
    assert [ranked[7, n] for n in (1, 2, 3)] == ["A", "C", "B"]


def _sources_with_later_sales(spark, folder, factor: int):
    """The tables with every later line repeated under new ids and moved to other products."""
    src = read_sources(spark, folder)
    late = src.sales_master.where(F.col("sale_date") >= F.lit(evaluation.DEFAULT_CUTOFF)).select(F.col("id").alias("sales_master_id"))
    later = src.sale_details.join(late, "sales_master_id", "left_semi")
    return later.withColumn("id", F.col("id") + 10 ** 9 * factor).withColumn("item_id", F.lit("NEW")).select(src.sale_details.columns)


def test_later_lines_do_not_change_suggestions(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    changed = f"{scratch}/changed"
    for name in ("sales_master", "contacts_master", "inventory_master", "lookup_master"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{changed}/{name}.parquet")
    src = read_sources(spark, folder)
    src.sale_details.unionByName(_sources_with_later_sales(spark, folder, 1)).write.parquet(f"{changed}/sale_details.parquet")
    before, after = (sorted(map(tuple, evaluation.learned_suggestions(spark, f).collect())) for f in (folder, changed))
    assert before == after and before
    rates = [evaluation.suggestion_hit_rate(spark, f).first() for f in (folder, changed)]
    assert rates[0].n_suggested == rates[1].n_suggested


def test_model_beats_the_most_bought_products(spark, data_root):
    hits = {r.method: r.n_hits for r in evaluation.suggestion_methods(spark, f"{data_root}/sf0.01").collect()}
    assert hits["model"] > hits["rules"] > hits["most bought"]


@pytest.mark.parametrize("order", [1, -1])
def test_fractions_are_ordered_exactly(spark, order):
    n = 3_000_000_019
    rows = [(n - 2, n - 1), (n - 1, n), (1, 3), (2, 6), (n, n)][::order]
    high, low = fraction_digits(F.col("a"), F.col("b"))
    df = spark.createDataFrame(rows, "a long, b long").select("a", high.alias("h"), low.alias("l"))
    found = df.orderBy(F.desc("h"), F.desc("l"), "a").collect()
    assert [r.a for r in found] == [n, n - 1, n - 2, 1, 2]
    assert found[3][1:] == found[4][1:]
