"""The hand-traced golden fixture: every stage of the default job."""

from __future__ import annotations

from pyspark.sql import functions as F

from cobuy.params import RuleParams
from cobuy.plans import jobs
from cobuy.plans.mining import mine, ranked_rules
from cobuy.sources.tables import read_sources


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_joined_and_cleaned_lines(spark, golden_dir):
    assert jobs.sales_lines(spark, golden_dir).count() == 18
    lines = jobs.non_delivery_lines(spark, golden_dir)
    assert lines.count() == 17
    assert lines.where(F.col("CategoryID").isNull()).select("ProductID").distinct().count() == 2


def test_purchases_count_lines_not_units(spark, golden_dir):
    purchases = jobs.purchases(spark, golden_dir)
    assert purchases.count() == 13
    got = {(r.CustomerID, r.ProductID): r.Quantity for r in purchases.collect()}
    assert got[(10, "C")] == 2
    assert got[(300, "D")] == 1


def test_baskets_and_popularity(spark, golden_dir):
    baskets = {r.CustomerID: r.items for r in jobs.customer_baskets(spark, golden_dir).collect()}
    assert baskets == {10: ["A", "B", "C"], 20: ["A", "B", "F"], 300: ["A", "D", "E"], 400: ["A", "F"],
                       500: ["A", "F"]}
    popularity = dict(rows(jobs.product_popularity(spark, golden_dir), "ProductID", "Quantity"))
    assert popularity == {"A": 5, "F": 3, "B": 2, "C": 2, "D": 1, "E": 1}
    assert rows(jobs.seed_products(spark, golden_dir), "ProductID") == [("A",), ("B",), ("C",), ("F",)]


def test_pair_weights_are_extension_weights(spark, golden_dir):
    pairs = {(r.a, r.b): (r.weight, r.buyers) for r in jobs.pair_itemsets(spark, golden_dir).collect()}
    assert pairs == {("A", "B"): (4, 2), ("A", "C"): (2, 1), ("A", "D"): (1, 1), ("A", "E"): (1, 1),
                     ("A", "F"): (6, 3), ("B", "C"): (2, 1), ("B", "F"): (2, 1)}


def test_triple_weights(spark, golden_dir):
    sets = {tuple(r.itemset): (r.k, r.weight, r.buyers) for r in jobs.frequent_itemsets_to_3(spark, golden_dir).collect()}
    assert sets[("A", "B", "C")] == (3, 3, 1)
    assert sets[("A", "B", "F")] == (3, 3, 1)
    assert sets[("A", "D", "E")] == (3, 2, 1)
    assert len([k for k in sets if len(k) == 3]) == 3


def test_kept_rules_ranked_with_holdout(spark, golden_dir):
    m = mine(read_sources(spark, golden_dir))
    assert m.scored.count() == 14
    ranked = [(r.id, r.if_bought, r.then_also, round(r.confidence, 6),
               None if r.holdout_confidence is None else round(r.holdout_confidence, 6))
              for r in ranked_rules(m.kept).orderBy("id").collect()]
    assert ranked == [(1, "B", "A", 1.0, None), (2, "C", "A", 1.0, None), (3, "C", "B", 1.0, None),
                      (4, "D", "A", 1.0, 1.0), (5, "E", "A", 1.0, 1.0), (6, "F", "A", 1.0, 1.0),
                      (7, "A", "F", 0.6, round(2 / 3, 6)), (8, "B", "C", 0.5, None), (9, "B", "F", 0.5, None)]


def test_top_one_seed(spark, golden_dir):
    kept = mine(read_sources(spark, golden_dir), RuleParams(seed_top_n=1)).kept
    assert sorted((r.premise[0], r.conclusion) for r in kept.collect()) == [
        ("A", "F"), ("B", "A"), ("C", "A"), ("D", "A"), ("E", "A"), ("F", "A")]


def test_published_table(spark, golden_dir):
    table = jobs.ranked_published_rules(spark, golden_dir)
    assert table.columns == ["id", "if_bought", "then_also", "created_at", "updated_at"]
    assert {r.created_at for r in table.collect()} == {"2026-01-05 00:00:00"}
    assert table.count() == 9
