"""Property tests: the Spark plans against the direct model, and invariances."""

from __future__ import annotations

from fractions import Fraction

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from cobuy.operators import baskets as B
from cobuy.operators import itemsets as I
from cobuy.params import RuleParams
from cobuy.plans.mining import mine_purchases
from cobuy.schemas import PURCHASES
from model import mine_model

#: Generate and replay only: shrinking a failing case through Spark takes too long.
FAST = (Phase.explicit, Phase.reuse, Phase.generate)

PRODUCTS = ["P1", "P2", "P3", "P4", "P5", "p1", "P1 "]

lines_strategy = st.lists(
    st.tuples(st.integers(min_value=150, max_value=260), st.sampled_from(PRODUCTS), st.integers(1, 3)),
    min_size=1, max_size=40)


def purchases_df(spark, lines):
    rows = {}
    for customer, product, order in lines:
        key = (customer, product, "CAT", f"SO-{customer}-{order}")
        rows[key] = rows.get(key, 0) + 1
    return spark.createDataFrame([(*k, v) for k, v in rows.items()], PURCHASES)


def model_inputs(lines):
    baskets, popularity = {}, {}
    for customer, product, _ in lines:
        baskets.setdefault(customer, set()).add(product)
        popularity[product] = popularity.get(product, 0) + 1
    return {c: frozenset(s) for c, s in baskets.items()}, popularity


def spark_result(m):
    itemsets = {frozenset(r.itemset): (r.weight, r.buyers) for r in m.itemsets.collect()}
    kept = {(tuple(r.premise), r.conclusion): (r.correct, r.correct + r.incorrect) for r in m.kept.collect()}
    return itemsets, kept


def assert_same(m, model):
    itemsets, kept = spark_result(m)
    want_sets, want_rules = model
    assert itemsets == want_sets
    assert {k: Fraction(a, b) for k, (a, b) in kept.items()} == want_rules


@settings(max_examples=12, deadline=None, derandomize=True, phases=FAST)
@given(lines=lines_strategy, min_support=st.sampled_from([1, 2]))
def test_pairs_match_model(spark, lines, min_support):
    baskets, popularity = model_inputs(lines)
    params = RuleParams(min_support=min_support)
    m = mine_purchases(purchases_df(spark, lines), params)
    assert_same(m, mine_model(baskets, popularity, min_support))


@settings(max_examples=10, deadline=None, derandomize=True, phases=FAST)
@given(lines=lines_strategy, min_support=st.sampled_from([1, 2]), top_n=st.sampled_from([1, None]))
def test_large_baskets_give_the_same_rules(spark, lines, min_support, top_n):
    df = purchases_df(spark, lines + [(customer, p, 1) for customer in (170, 999) for p in PRODUCTS])
    rules = lambda size: sorted(map(str, mine_purchases(df, RuleParams(
        min_support=min_support, seed_top_n=top_n, large_basket=size)).kept.collect()))
    assert rules(3) == rules(1000)


@settings(max_examples=8, deadline=None, derandomize=True, phases=FAST)
@given(lines=lines_strategy, top_n=st.sampled_from([1, 2, None]))
def test_triples_match_model(spark, lines, top_n):
    baskets, popularity = model_inputs(lines)
    m = mine_purchases(purchases_df(spark, lines), RuleParams(max_len=3, seed_top_n=top_n))
    assert_same(m, mine_model(baskets, popularity, 1, 3, top_n=top_n))


@settings(max_examples=8, deadline=None, derandomize=True, phases=FAST)
@given(lines=lines_strategy)
def test_salting_changes_nothing(spark, lines):
    df = purchases_df(spark, lines)
    plain = spark_result(mine_purchases(df, RuleParams()))
    salted = spark_result(mine_purchases(df, RuleParams(pairs_per_task=1)))
    assert plain == salted
    plain3 = spark_result(mine_purchases(df, RuleParams(max_len=3)))
    salted3 = spark_result(mine_purchases(df, RuleParams(max_len=3, pairs_per_task=1)))
    assert plain3 == salted3


@settings(max_examples=6, deadline=None, derandomize=True, phases=FAST)
@given(lines=lines_strategy)
def test_pair_path_equals_general_extension(spark, lines):
    df = purchases_df(spark, lines)
    items = B.basket_items(df)
    stats = I.flag_seeds(B.product_stats(items))
    pairs = {(r.a, r.b): (r.weight, r.buyers) for r in I.pair_itemsets(items, stats).collect()}
    holders = I.seed_holders(items, stats)
    general, _ = I.extend_itemsets(holders, items)
    assert pairs == {tuple(r.itemset): (r.weight, r.buyers) for r in general.collect()}


def test_partitioning_changes_nothing(spark):
    lines = [(c, p, o) for c in range(150, 200) for p, o in zip(PRODUCTS, [1, 2, 1, 3, 2, 1, 1]) if (c + len(p)) % 3]
    df = purchases_df(spark, lines)
    one = spark_result(mine_purchases(df.coalesce(1), RuleParams()))
    many = spark_result(mine_purchases(df.repartition(7), RuleParams()))
    assert one == many


def test_correct_plus_incorrect_is_premise_buyers(spark):
    lines = [(c, p, 1) for c in range(150, 230) for i, p in enumerate(PRODUCTS) if (c * (i + 1)) % 4 == 0]
    m = mine_purchases(purchases_df(spark, lines), RuleParams())
    buyers = {r.ProductID: r.buyers for r in m.stats.collect()}
    for r in m.scored.collect():
        assert r.correct + r.incorrect == buyers[r.premise[0]]
        assert r.correct >= 1


@settings(max_examples=8, deadline=None, derandomize=True, phases=FAST)
@given(lines=lines_strategy, min_support=st.sampled_from([1, 2]))
def test_general_extension_matches_model(spark, lines, min_support):
    baskets, popularity = model_inputs(lines)
    items = B.basket_items(purchases_df(spark, lines))
    stats = I.flag_seeds(B.product_stats(items), min_support)
    got = {frozenset(r.itemset): (r.weight, r.buyers)
           for r in I.frequent_itemsets(items, stats, min_support, 3, pairs_per_task=1).collect()}
    assert got == mine_model(baskets, popularity, min_support, 3)[0]


def test_triples_with_higher_support_match_model(spark):
    lines = [(c, p, (c + i) % 3) for c in range(150, 190) for i, p in enumerate(PRODUCTS) if (c * (i + 2)) % 5 < 3]
    baskets, popularity = model_inputs(lines)
    m = mine_purchases(purchases_df(spark, lines), RuleParams(max_len=3, min_support=3))
    assert_same(m, mine_model(baskets, popularity, 3, 3))
