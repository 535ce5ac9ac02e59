"""Rules of past runs, what followed publication, and rules that chance explains, on hand-worked rows."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from fractions import Fraction

import numpy as np
import pytest

from cobuy.functions.chance import log10_tail
from cobuy.operators.outcome import rule_outcomes
from cobuy.operators.significance import significant_pairs
from cobuy.plans.history import kept_series


def _day(n: int) -> datetime:
    return datetime(2025, 3, n, 12, tzinfo=timezone.utc)


def test_series_end_and_start_again_with_the_confidence(spark):
    lines = [(1, "A", 0), (1, "A", 0), (1, "B", 0), (2, "A", 1), (3, "A", 1), (2, "B", 2)]
    found = kept_series(spark.createDataFrame(lines, "CustomerID long, ProductID string, run int"), 4)
    assert sorted(map(tuple, found.collect())) == [
        ("A", "B", 0, 0, 1.0), ("A", "B", 2, 3, 2 / 3), ("B", "A", 0, 3, 1.0)]


def test_outcomes_compare_customers_reached_with_others(spark):
    lines = [(1, "A", _day(1)), (1, "B", _day(3)), (2, "A", _day(1)), (3, "C", _day(1)), (3, "B", _day(2)),
             (4, "A", _day(1)), (4, "B", _day(1)), (4, "B", _day(3)), (5, "A", _day(3)), (5, "B", _day(3)), (6, "A", None)]
    rules = [("A", "B", ["A"], _day(2)), ("A, C", "B", ["A", "C"], _day(2)), ("A", "A", ["A"], _day(2)), ("Z", "B", ["Z"], _day(1))]
    found = rule_outcomes(spark.createDataFrame(rules, "if_bought string, then_also string, premise array<string>, since timestamp"),
                          spark.createDataFrame(lines, "CustomerID long, ProductID string, sale_date timestamp"))
    assert {(r[0], r[1]): tuple(r[2:]) for r in found.collect()} == {
        ("A", "B"): (2, 1, 1, 1, 0.5, 1.0), ("A, C", "B"): (0, 0, 3, 2, None, 2 / 3),
        ("A", "A"): (0, 0, 1, 0, None, 0.0), ("Z", "B"): (0, 0, 0, 0, None, None)}


@pytest.mark.parametrize("total", [1, 7, 60, 900])
def test_chances_equal_exact_fractions(total):
    rng = np.random.default_rng(total)
    rows = [(0, 1, 1), (1, 1, 1), (1, 1, total), (total, total, total)]
    for a, b in rng.integers(1, total + 1, (60, 2)):
        rows.append((int(rng.integers(max(0, a + b - total), min(a, b) + 1)), int(a), int(b)))
    found = log10_tail(*np.array(rows).T, np.full(len(rows), total))
    for value, (n, a, b) in zip(found, rows):
        ways = sum(math.comb(a, k) * math.comb(total - a, b - k) for k in range(n, min(a, b) + 1))
        share = Fraction(ways, math.comb(total, b))
        exact = math.log10(share.numerator) - math.log10(share.denominator)
        assert value == pytest.approx(exact, rel=1e-9, abs=1e-11)


def test_pairs_bought_once_are_left_to_chance(spark):
    # P and Q always meet; R and S met once; T is in every basket, so meeting it says nothing.
    products = spark.createDataFrame([("P", 20), ("Q", 20), ("R", 10), ("S", 10), ("T", 100)], "ProductID string, buyers long")
    pairs = spark.createDataFrame([("P", "Q", 20), ("R", "S", 1), ("P", "T", 20), ("Q", "T", 20)], "a string, b string, buyers long")
    found = significant_pairs(pairs, products, 100).collect()
    assert [(r.a, r.b, r.buyers) for r in found] == [("P", "Q", 20)]
    assert found[0].log10_p == pytest.approx(-math.log10(math.comb(100, 20)))
    assert significant_pairs(pairs, products, 100, max_false_share=1).count() == 4
    assert significant_pairs(pairs.limit(0), products, 100).count() == 0
