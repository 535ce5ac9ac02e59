"""The largest common sets of products against all intersections of baskets."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from cobuy.operators import bundles

SCHEMA = "CustomerID long, ProductID string"


def _by_intersections(baskets: dict[int, set[str]], least: int) -> dict[tuple, int]:
    """A largest common set is what some ``least`` baskets have in common."""
    common = {frozenset(set.intersection(*chosen)) for chosen in itertools.combinations(baskets.values(), least)}
    return {tuple(sorted(s)): sum(s <= b for b in baskets.values()) for s in common
            if len(s) > 1 and not any(s < other for other in common)}


@pytest.mark.parametrize("seed,share,per_pass", [(1, 0.2, 1_000_000), (2, 0.15, 40), (3, 0.3, 1)])
def test_largest_sets_equal_intersections_of_baskets(spark, monkeypatch, seed, share, per_pass):
    monkeypatch.setattr(bundles, "COUNTS_PER_PASS", per_pass)
    monkeypatch.setattr(bundles, "BLOCK_ROWS", 7)
    rng = np.random.default_rng(seed)
    often = rng.random(12) * 0.8
    baskets = {i: {f"p{c}" for c in np.flatnonzero(rng.random(12) < often)} | {"bag"} for i in range(20)}
    rows = [(i, p) for i, b in baskets.items() for p in b]
    found = bundles.largest_common_sets(spark.createDataFrame(rows + rows[:9], SCHEMA), share).collect()
    assert {tuple(r.products): r.buyers for r in found} == _by_intersections(baskets, round(20 * share))
    assert len(found) == len({tuple(r.products) for r in found}) > 0
    assert all(r.n_products == len(r.products) for r in found)


def test_large_baskets_with_much_in_common_are_one_set(spark):
    rows = [(i, f"p{c:03}") for i in range(3) for c in range(150 + i)] + [(9, "p000"), (9, "P000"), (8, "P000 "), (7, "P000")]
    found = bundles.largest_common_sets(spark.createDataFrame(rows, SCHEMA), 0.5).collect()  # three of six baskets
    assert [tuple(r) for r in found] == [([f"p{c:03}" for c in range(150)], 150, 3)]


def test_no_common_pair_gives_no_sets(spark):
    lines = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B"), (4, "B")], SCHEMA)
    assert bundles.largest_common_sets(lines, 0.5).count() == 0
    assert bundles.largest_common_sets(lines.limit(0)).count() == 0
