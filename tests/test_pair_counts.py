"""Jobs that count pairs of products move baskets between tasks, never the pairs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from cobuy.operators import baskets as B
from cobuy.operators import itemsets as I
from cobuy.operators.confident import confident_rule_counts, large_baskets
from cobuy.operators.similar import basket_neighbours, product_neighbours, similar_suggestions
from cobuy.params import RuleParams
from cobuy.plans import evaluation, history, jobs, publish
from cobuy.plans.mining import mine_purchases
from test_plans import plan_text


@pytest.mark.parametrize("job", [
    jobs.kept_rules, jobs.unseeded_pair_rules, jobs.approx_rule_confidence_sketch, jobs.run_summary,
    evaluation.crossfold_confidence, publish.rule_drift], ids=lambda job: job.__name__)
def test_no_shuffle_by_pair(spark, golden_dir, job):
    moved_by = re.findall(r"Arguments: hashpartitioning\((.*)\), ", plan_text(job(spark, golden_dir)))
    assert moved_by and not [keys for keys in moved_by if re.search(r"\b(a|b|if_bought|premise_item|_a|_b)#", keys)]


def test_history_moves_no_pairs_before_rules_are_kept(spark, golden_dir):
    moved_by = re.findall(r"Arguments: hashpartitioning\((.*)\), ", plan_text(history.rule_history(spark, golden_dir)))
    assert moved_by and not [keys for keys in moved_by if re.search(r"\b(a|b)#", keys)]


def test_neighbours_from_baskets_equal_those_from_pairs(spark):
    rows = [(c, p, 1 + c % 2) for c in range(40) for i, p in enumerate("ABCDEFG") if (c * (i + 2)) % 5 < 3]
    items = B.basket_items(spark.createDataFrame(rows, "CustomerID long, ProductID string, Quantity long"))
    stats = I.product_codes(I.flag_seeds(B.product_stats(items)))
    found = basket_neighbours(items, stats, 3).collect()
    assert sorted(found) == sorted(product_neighbours(I.pair_itemsets(items, stats), stats, 3).collect())
    assert len(found) == 21


def test_kept_rules_make_no_pairs_of_a_large_basket(spark):
    """One account holds 300 products that two others hold too; only pairs of small baskets are counted."""
    rows = [(1, f"P{i}", 1) for i in range(300)] + [(2 + i // 3 + 100 * copy, f"P{i}", 1) for copy in (1, 2) for i in range(300)]
    mined = mine_purchases(spark.createDataFrame(rows, "CustomerID long, ProductID string, Quantity long"), RuleParams(large_basket=100))
    assert mined.kept.where("correct = 3").count() == 600
    large = large_baskets(mined.items, 100)
    counts = confident_rule_counts(mined.items, mined.stats, large, "0.4")
    assert counts.count() == 600 and mined.scored.count() == 300 * 299


def test_suggestions_move_only_the_best_of_each_basket(spark):
    rows = [(c, p) for c in range(20) for i, p in enumerate("ABCDEFG") if (c * (i + 2)) % 5 < 3]
    items = spark.createDataFrame(rows, "CustomerID long, ProductID string")
    stats = items.groupBy("ProductID").agg(F.count("*").alias("buyers"))
    near = spark.createDataFrame([("A", "B", 0.5), ("B", "C", 0.5)], "ProductID string, neighbour string, similarity double")
    moved_by = re.findall(r"Arguments: hashpartitioning\((.*)\), ", plan_text(similar_suggestions(items, near, stats, 2)))
    assert len([keys for keys in moved_by if re.search(r"CustomerID#\d+L?, (ProductID|_id)#", keys)]) == 1
