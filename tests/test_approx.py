"""Approximate queries stay within their stated error against exact answers."""

from __future__ import annotations

from cobuy.operators import approx
from cobuy.plans import jobs
from compare import duckdb_rows
from cobuy.plans.duckdb_sql import BY_QUERY


def test_product_buyers_within_tolerance(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {r.ProductID: r.buyers_estimate for r in jobs.approx_product_buyers(spark, folder).collect()}
    _, exact_rows = duckdb_rows(folder, f"SELECT ProductID, count(DISTINCT CustomerID) FROM ({BY_QUERY['purchases']}) "
                                        "GROUP BY 1")
    exact = dict(exact_rows)
    assert set(got) == set(exact)
    close = 0
    for product, n in exact.items():
        error = abs(got[product] - n) / n
        assert error <= 0.10
        close += error <= 0.03
        if n <= 100:
            assert got[product] == n
    assert close >= 0.95 * len(exact)


def test_basket_size_quantiles_rank_error(spark, data_root):
    folder = f"{data_root}/sf0.01"
    sizes = sorted(r.n_items for r in jobs.customer_baskets(spark, folder).collect())
    n = len(sizes)
    for row in jobs.approx_basket_size_quantiles(spark, folder).collect():
        if row.q == 1.0:
            assert row.n_items == sizes[-1]
            continue
        assert row.n_items in sizes
        ranks = [i + 1 for i, s in enumerate(sizes) if s == row.n_items]
        assert any(abs(r - row.q * n) <= 0.01 * n + 1 for r in ranks)


def test_top_pairs_from_a_sample(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = jobs.approx_top_pairs(spark, folder, n=10, buyers_per_premise=100).collect()
    _, exact = duckdb_rows(folder, f"""WITH bought AS (SELECT DISTINCT CustomerID, ProductID FROM ({BY_QUERY['purchases']}))
                           SELECT x.ProductID, y.ProductID, count(*) AS n FROM bought x JOIN bought y
                           ON x.CustomerID = y.CustomerID AND x.ProductID < y.ProductID GROUP BY 1, 2
                           ORDER BY n DESC LIMIT 10""")
    truth = {(a, b): n for a, b, n in exact}
    assert [r.rank for r in got] == list(range(1, 11))
    assert len({(r.a, r.b) for r in got} & set(truth)) >= 7
    tenth = min(truth.values())
    for r in got:
        assert r.buyers_estimate >= 0.8 * tenth


def test_sampled_confidences_are_sample_ratios(spark, data_root):
    rows = jobs.sampled_rule_confidence(spark, f"{data_root}/sf0.01", fraction=0.3).collect()
    assert rows
    for r in rows:
        assert abs(r.confidence - r.correct / (r.correct + r.incorrect)) < 1e-12


def test_confidences_from_sampled_buyers(spark, data_root):
    folder, sampled = f"{data_root}/sf0.01", 200
    exact = {(r.premise[0], r.conclusion): (r.correct / (r.correct + r.incorrect), r.correct + r.incorrect)
             for r in jobs.rule_counts(spark, folder).collect()}
    found = {(r.premise[0], r.conclusion): r.confidence_estimate
             for r in jobs.approx_rule_confidence_sketch(spark, folder, sampled).collect()}
    assert set(found) <= set(exact)
    assert {p for p, _ in found} == {p for p, _ in exact}
    assert not [rule for rule, (confidence, _) in exact.items() if confidence > 10 / sampled and rule not in found]
    for rule, (confidence, buyers) in exact.items():
        if buyers <= sampled:
            assert abs(found[rule] - confidence) < 1e-12
        elif rule in found:
            assert abs(found[rule] - confidence) < 6 * (0.25 / sampled) ** 0.5


def test_top_pairs_sketch_only_the_products_of_the_best_pairs(spark, golden_dir, monkeypatch):
    sketched = []
    build = approx.product_buyer_sketches

    def record(purchases, *args, **kwargs):
        sketched.append(purchases.select("ProductID").distinct().count())
        return build(purchases, *args, **kwargs)

    monkeypatch.setattr(approx, "product_buyer_sketches", record)
    assert jobs.approx_top_pairs(spark, golden_dir, n=1, candidates_per_result=1).count() == 1
    assert sketched == [2]
