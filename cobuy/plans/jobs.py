"""Batch queries of the basket job, each a function of (spark, source_dir).

``source_dir`` is a folder holding the source tables as Parquet (see
``cobuy.sources.tables``).  Every function returns a lazy DataFrame with the
columns its docstring names; optional keyword parameters default to the
weekly job's choices.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.functions.fractions import ratio_above
from cobuy.functions.sets import premise_text
from cobuy.functions.text import percent_text, utc_text
from cobuy.operators import accounts
from cobuy.operators import approx as A
from cobuy.operators import baskets as B
from cobuy.operators import itemsets as I
from cobuy.operators import prepare as P
from cobuy.operators import quality as Q
from cobuy.operators import recommend as S
from cobuy.operators import rules as R
from cobuy.operators.bundles import largest_common_sets
from cobuy.operators.components import linked_groups
from cobuy.operators.growth import kept_from_counts
from cobuy.operators.ranking import top_n
from cobuy.operators.returns import without_returns
from cobuy.operators.sequences import later_purchases
from cobuy.operators.significance import significant_counts
from cobuy.params import RuleParams
from cobuy.plans.mining import best_rules, mine, mine_purchases, published_rules, ranked_rules
from cobuy.session import materialise
from cobuy.sources.tables import read_sources, read_table

#: Run time used when a caller gives none: the weekly run that follows the
#: previously published run of 2025-12-29.  Production callers pass run_ts.
DEFAULT_RUN_TS = datetime(2026, 1, 5, 0, 0, 0, tzinfo=timezone.utc)

DEFAULTS = RuleParams()


# -- preparation ----------------------------------------------------------------
def sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """OrderID, CustomerID, QtyOrdered, ProductID, CategoryID, ProductDesc per joined line."""
    return P.sales_lines(read_sources(spark, source_dir))


def item_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """id, item_code, description_1, category for every stock row."""
    src = read_sources(spark, source_dir)
    return P.item_categories(src.inventory_master, src.lookup_master)


def non_delivery_lines(spark: SparkSession, source_dir: str, excluded=DEFAULTS.excluded_categories) -> DataFrame:
    """The joined lines without delivery-charge lines (null categories stay)."""
    return P.exclude_categories(P.sales_lines(read_sources(spark, source_dir)), excluded)


def purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """CustomerID, ProductID, CategoryID, OrderID, Quantity (lines per group)."""
    return P.purchases(read_sources(spark, source_dir))


def holdout_purchases(spark: SparkSession, source_dir: str, excluded=DEFAULTS.holdout_excluded) -> DataFrame:
    """Purchases of customers whose number is outside ``excluded`` (0-199)."""
    return P.holdout_purchases(P.purchases(read_sources(spark, source_dir)), excluded)


def customer_baskets(spark: SparkSession, source_dir: str) -> DataFrame:
    """CustomerID, items (sorted distinct products), n_items."""
    items = B.basket_items(P.purchases(read_sources(spark, source_dir)))
    return B.customer_baskets(items)


def merged_account_baskets(spark: SparkSession, source_dir: str,
                           as_of: datetime = datetime(2025, 9, 1, tzinfo=timezone.utc)) -> DataFrame:
    """CustomerID, items, n_items with the sales of merged accounts in the basket of the account that survived.

    Merges made by ``as_of`` count, over any number of steps; sales of all dates are used.
    """
    src = read_sources(spark, source_dir)
    survivors = accounts.surviving_contacts(read_table(spark, source_dir, "contact_merges"), src.contacts_master, as_of)
    merged = src.with_contacts(accounts.merge_contacts(src.contacts_master, survivors))
    return B.customer_baskets(B.basket_items(P.purchases(merged)))


def product_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    """ProductID, Quantity: purchase lines per product."""
    return B.product_popularity(P.purchases(read_sources(spark, source_dir)))


def product_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """ProductID, description (smallest), label 'code:description'."""
    return Q.product_labels(non_delivery_lines(spark, source_dir))


def item_description_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """ProductID, n_descriptions, descriptions for codes sold under several descriptions."""
    return Q.item_description_conflicts(sales_lines(spark, source_dir))


def orphan_sale_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """id, sales_master_id, inventory_id, item_id, reason for lines the joins drop."""
    return Q.orphan_sale_lines(read_sources(spark, source_dir))


def data_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """check, n for the ten source-defect counts."""
    src = read_sources(spark, source_dir)
    return Q.data_quality_report(src, P.sales_lines(src))


def duplicate_customer_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """customerID, n_contacts, contact_ids for numbers on several contact rows."""
    return Q.duplicate_customer_accounts(read_sources(spark, source_dir).contacts_master)


def basket_size_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """n_items, n_customers, pair_count: the basket-size distribution."""
    return B.basket_size_profile(B.basket_items(P.purchases(read_sources(spark, source_dir))))


# -- mining -----------------------------------------------------------------------
def _mined(spark, source_dir, params=DEFAULTS, product_column="item_id"):
    return mine(read_sources(spark, source_dir), params, product_column)


def seed_products(spark: SparkSession, source_dir: str, min_support: int = 1) -> DataFrame:
    """ProductID, Quantity for products with popularity strictly above ``min_support``."""
    stats = B.product_stats(B.basket_items(P.purchases(read_sources(spark, source_dir))))
    return I.seed_products(stats, min_support)


def pair_itemsets(spark: SparkSession, source_dir: str, min_support: int = 1) -> DataFrame:
    """a, b, weight, buyers for every pair grown from the seeds."""
    m = _mined(spark, source_dir, RuleParams(min_support=min_support))
    return m.pairs.select("a", "b", "weight", "buyers")


def itemsets_min_support_5(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seeded pairs at minimum support 5: a, b, weight, buyers."""
    return pair_itemsets(spark, source_dir, min_support=5)


def frequent_itemsets_to_3(spark: SparkSession, source_dir: str, max_len: int = 3, min_support: int = 1) -> DataFrame:
    """k, itemset, weight, buyers for mined itemsets of 2 to ``max_len`` items."""
    m = _mined(spark, source_dir, RuleParams(max_len=max_len, min_support=min_support))
    return m.itemsets.select(F.col("k").cast("int").alias("k"), "itemset", "weight", "buyers")


def itemset_holders(spark: SparkSession, source_dir: str) -> DataFrame:
    """CustomerID, itemset [a, b]: every basket holding each mined pair."""
    src = read_sources(spark, source_dir)
    items = B.basket_items(P.purchases(src))
    stats = I.flag_seeds(B.product_stats(items))
    return I.pair_rows(items, stats).select("CustomerID", F.array("a", "b").alias("itemset"))


def candidate_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """premise, conclusion for both directions of every mined pair."""
    return _mined(spark, source_dir).scored.select("premise", "conclusion")


def rule_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """premise, conclusion, correct, incorrect for every candidate rule."""
    return _mined(spark, source_dir).scored.select("premise", "conclusion", "correct", "incorrect")


def rule_confidence(spark: SparkSession, source_dir: str) -> DataFrame:
    """premise, conclusion, confidence for every candidate rule."""
    return _mined(spark, source_dir).scored.select("premise", "conclusion", "confidence")


def kept_rules(spark: SparkSession, source_dir: str, min_confidence=DEFAULTS.min_confidence) -> DataFrame:
    """premise, conclusion, confidence for rules strictly above ``min_confidence``."""
    m = _mined(spark, source_dir, RuleParams(min_confidence=min_confidence))
    return m.kept.select("premise", "conclusion", "confidence")


def holdout_confidence(spark: SparkSession, source_dir: str) -> DataFrame:
    """premise, conclusion, holdout_correct, holdout_incorrect, holdout_confidence for every candidate."""
    return _mined(spark, source_dir).scored.select(
        "premise", "conclusion", "holdout_correct", "holdout_incorrect", "holdout_confidence")


def holdout_kept_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """premise, conclusion, confidence, holdout_confidence for kept rules only."""
    return _mined(spark, source_dir).kept.select("premise", "conclusion", "confidence", "holdout_confidence")


def numbered_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """id, if_bought, then_also, confidence: kept rules numbered in confidence order."""
    return ranked_rules(_mined(spark, source_dir).kept).select("id", "if_bought", "then_also", "confidence")


def rules_with_holdout_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """id, if_bought, then_also, confidence, holdout_confidence of the published ranking."""
    return ranked_rules(_mined(spark, source_dir).kept).select(
        "id", "if_bought", "then_also", "confidence", "holdout_confidence")


def returned_lines_excluded_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """premise, conclusion, confidence of the rules mined from the lines that were not returned."""
    src = read_sources(spark, source_dir)
    lines = without_returns(src.sale_details, read_table(spark, source_dir, "return_links"))
    return mine(src.with_details(lines)).kept.select("premise", "conclusion", "confidence")


def later_purchase_rules(spark: SparkSession, source_dir: str, min_confidence=DEFAULTS.min_confidence) -> DataFrame:
    """first_bought, later_bought, buyers, followers, confidence of follow-up purchases in later sales."""
    lines = P.purchase_lines(read_sources(spark, source_dir), DEFAULTS, sale_columns=("sale_date",))
    return later_purchases(lines.where(F.col("sale_date").isNotNull()), DEFAULTS.min_support, min_confidence)


def product_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """ProductID, group_id, n_products: products joined by chains of rules that are kept in both directions."""
    rules = _mined(spark, source_dir).kept.select(F.col("premise")[0].alias("_p"), F.col("conclusion").alias("_c"))
    mutual = (rules.groupBy(F.least("_p", "_c").alias("a"), F.greatest("_p", "_c").alias("b"))
              .agg(F.count(F.lit(1)).alias("_n")).where("_n = 2"))
    groups = linked_groups(mutual)
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_products"))
    return groups.join(sizes, "group_id").select(F.col("item").alias("ProductID"), "group_id", "n_products")


def product_bundles(spark: SparkSession, source_dir: str, min_share: float = 0.02) -> DataFrame:
    """products, n_products, buyers: the largest sets that at least ``min_share`` of all baskets hold, to plan bundles."""
    return largest_common_sets(B.basket_items(P.purchases(read_sources(spark, source_dir))), min_share)


def rule_texts(kept: DataFrame) -> DataFrame:
    """Kept rules with their published text columns if_bought and then_also."""
    return kept.select(premise_text(F.col("premise")).alias("if_bought"),
                       F.col("conclusion").cast("string").alias("then_also"), "*")


def formatted_rules(spark: SparkSession, source_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """if_bought, then_also, created_at, updated_at of every kept rule (one run time)."""
    stamp = F.lit(utc_text(run_ts or DEFAULT_RUN_TS))
    kept = _mined(spark, source_dir).kept
    return kept.select(premise_text(F.col("premise")).alias("if_bought"),
                       F.col("conclusion").alias("then_also"), stamp.alias("created_at"),
                       stamp.alias("updated_at"))


def ranked_published_rules(spark: SparkSession, source_dir: str, run_ts: datetime | None = None,
                           params: RuleParams = DEFAULTS) -> DataFrame:
    """The five-column rules table of one run, not yet published."""
    return published_rules(_mined(spark, source_dir, params).kept, run_ts or DEFAULT_RUN_TS)


def labeled_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """id, if_bought_label, then_also_label, confidence with 'code:description' labels."""
    src = read_sources(spark, source_dir)
    lines = P.sales_lines(src)
    labels = Q.product_labels(P.exclude_categories(lines, DEFAULTS.excluded_categories))
    ranked = ranked_rules(mine(src).kept)
    members = ranked.select("id", F.posexplode("premise").alias("_pos", "ProductID"))
    member_labels = (members.join(labels.select("ProductID", "label"), "ProductID", "left")
                     .select("id", "_pos", F.coalesce("label", "ProductID").alias("label"))
                     .groupBy("id").agg(F.array_join(F.transform(
                         F.array_sort(F.collect_list(F.struct("_pos", "label"))), lambda s: s["label"]),
                         ", ").alias("if_bought_label")))
    conclusion = labels.select(F.col("ProductID").alias("conclusion"), F.col("label").alias("_c"))
    return (ranked.join(member_labels, "id", "inner").join(conclusion, "conclusion", "left")
            .select("id", "if_bought_label", F.coalesce("_c", "conclusion").alias("then_also_label"),
                    "confidence"))


def top_products(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """rank, ProductID, Quantity of the ``n`` most popular products."""
    popularity = product_popularity(spark, source_dir)
    return top_n(popularity, n, (F.desc("Quantity"), F.asc("ProductID"))).select("rank", "ProductID", "Quantity")


def top_seeded_rules(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """premise, conclusion, confidence when only the ``n`` most popular products seed."""
    return _mined(spark, source_dir, RuleParams(seed_top_n=n)).kept.select("premise", "conclusion", "confidence")


def top_rules_report(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """rank, sentence, confidence_text for the ``n`` best rules."""
    return best_rules(_mined(spark, source_dir).kept, n).select(
        F.col("id").cast("int").alias("rank"),
        F.concat(F.lit("If a person buys "), F.col("if_bought"), F.lit(", they will also buy "),
                 F.col("then_also")).alias("sentence"),
        percent_text(F.col("confidence")).alias("confidence_text"))


def triple_rules(spark: SparkSession, source_dir: str, max_len: int = 3) -> DataFrame:
    """if_bought, then_also, premise_size, confidence from itemsets of up to three products."""
    kept = _mined(spark, source_dir, RuleParams(max_len=max_len)).kept
    return kept.select(premise_text(F.col("premise")).alias("if_bought"), F.col("conclusion").alias("then_also"),
                       F.size("premise").cast("int").alias("premise_size"), "confidence")


def rule_lift_support(spark: SparkSession, source_dir: str) -> DataFrame:
    """premise, conclusion, confidence, support, lift of the kept rules."""
    m = _mined(spark, source_dir)
    n_baskets = m.items.select("CustomerID").distinct().count()
    return R.with_lift_support(m.kept, m.stats, n_baskets).select(
        "premise", "conclusion", "confidence", "support", "lift")


def customer_suggestions(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """CustomerID, rank, ProductID, score: up to ``n`` suggested products per customer."""
    m = _mined(spark, source_dir)
    return S.customer_suggestions(m.items, m.kept, n)


def suggestion_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """n_customers, n_covered, share of customers with at least one suggestion."""
    m = _mined(spark, source_dir)
    customers = m.items.select("CustomerID").distinct().agg(F.count(F.lit(1)).alias("v")).select(
        F.lit("n_customers").alias("metric"), "v")
    covered = (S.customer_suggestions(m.items, m.kept, 1).select("CustomerID").distinct()
               .agg(F.count(F.lit(1)).alias("v")).select(F.lit("n_covered").alias("metric"), "v"))
    one_row = customers.unionByName(covered).groupBy().agg(
        F.max(F.when(F.col("metric") == "n_customers", F.col("v"))).alias("n_customers"),
        F.max(F.when(F.col("metric") == "n_covered", F.col("v"))).alias("n_covered"))
    return one_row.select(F.coalesce("n_customers", F.lit(0)).cast("bigint").alias("n_customers"),
                          F.coalesce("n_covered", F.lit(0)).cast("bigint").alias("n_covered")).withColumn(
        "share", F.try_divide(F.col("n_covered").cast("double"), F.col("n_customers").cast("double")))


def also_bought_by_product(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """ProductID, rank, also_bought, confidence: each premise product's best conclusions."""
    return S.also_bought(_mined(spark, source_dir).kept, n)


def category_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """if_category, then_category, confidence: rules between categories of each basket."""
    m = mine_purchases(P.purchases(read_sources(spark, source_dir)), DEFAULTS, "CustomerID", "CategoryID")
    return m.kept.select(F.col("premise")[0].alias("if_category"), F.col("conclusion").alias("then_category"),
                         "confidence")


def order_basket_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """if_bought, then_also, confidence where a basket is one sale number."""
    m = mine_purchases(P.purchases(read_sources(spark, source_dir)), DEFAULTS, "OrderID", "ProductID",
                       holdout=False)
    return m.kept.select(F.col("premise")[0].alias("if_bought"), F.col("conclusion").alias("then_also"),
                         "confidence")


def inventory_key_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """if_bought, then_also (stock row ids), confidence: rules keyed by inventory id."""
    m = _mined(spark, source_dir, DEFAULTS, product_column="inventory_id")
    return m.kept.select(F.col("premise")[0].alias("if_bought"), F.col("conclusion").alias("then_also"),
                         "confidence")


def unseeded_pair_rules(spark: SparkSession, source_dir: str, min_count: int = 2,
                        min_confidence=DEFAULTS.min_confidence) -> DataFrame:
    """if_bought, then_also, support_count, confidence of textbook pair rules (no seed rule)."""
    items = materialise(B.basket_items(P.purchases(read_sources(spark, source_dir))))
    stats = B.product_stats(items).withColumn("is_seed", F.lit(1))
    pairs = I.pair_itemsets(items, stats).where(F.col("buyers") >= min_count)
    kept = R.kept_rules(R.with_confidence(R.rule_counts_from_pairs(pairs)), min_confidence)
    return kept.select(F.col("premise")[0].alias("if_bought"), F.col("conclusion").alias("then_also"),
                       F.col("correct").alias("support_count"), "confidence")


# -- reports ----------------------------------------------------------------------
def _one_row(parts: list[tuple[str, DataFrame]]) -> DataFrame:
    """Single-row DataFrame of named counts, each part a DataFrame whose rows are counted."""
    stacked = None
    for name, df in parts:
        row = df.agg(F.count(F.lit(1)).alias("v")).select(F.lit(name).alias("metric"), "v")
        stacked = row if stacked is None else stacked.unionByName(row)
    return stacked.groupBy().agg(*(
        F.coalesce(F.max(F.when(F.col("metric") == name, F.col("v"))), F.lit(0)).cast("bigint").alias(name)
        for name, _ in parts))


def run_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """n_customers, n_purchases, n_seeds, n_itemsets, n_candidates, n_rules in one row."""
    m = mine(read_sources(spark, source_dir))
    one_row = _one_row([
        ("n_customers", m.items.select("CustomerID").distinct()),
        ("n_purchases", m.purchases),
        ("n_seeds", m.stats.where(F.col("is_seed") == 1)),
    ])
    # Each pair gives two rules; all three counts come from one pass over the pairs.
    kept = sum(ratio_above(F.col("buyers"), F.col(f"{side}_buyers"), DEFAULTS.min_confidence).cast("int") for side in ("a", "b"))
    pairs = m.pairs.agg(F.count(F.lit(1)).alias("n_itemsets"), (2 * F.count(F.lit(1))).alias("n_candidates"),
                        F.coalesce(F.sum(kept), F.lit(0)).alias("n_rules"))
    return one_row.crossJoin(pairs)


CONFIDENCE_THRESHOLDS = ("0.1", "0.2", "0.3", "0.4", "0.5", "0.6", "0.7", "0.8", "0.9")


def confidence_threshold_sweep(spark: SparkSession, source_dir: str,
                               thresholds=CONFIDENCE_THRESHOLDS) -> DataFrame:
    """threshold, n_rules, n_premises: rules that each confidence threshold would keep."""
    scored = _mined(spark, source_dir).scored
    total = F.col("correct") + F.col("incorrect")
    above = [F.count_if(ratio_above(F.col("correct"), total, t)).alias(f"_r{i}") for i, t in enumerate(thresholds)]
    by_premise = scored.groupBy("premise").agg(*above)
    wide = by_premise.agg(*(F.coalesce(F.sum(f"_r{i}"), F.lit(0)).alias(f"_r{i}") for i in range(len(thresholds))),
                          *(F.count_if(F.col(f"_r{i}") > 0).alias(f"_p{i}") for i in range(len(thresholds))))
    return wide.select(F.explode(F.array(*(
        F.struct(F.lit(float(t)).alias("threshold"), F.col(f"_r{i}").cast("bigint").alias("n_rules"),
                 F.col(f"_p{i}").cast("bigint").alias("n_premises"))
        for i, t in enumerate(thresholds)))).alias("_s")).select("_s.*")


SUPPORT_LEVELS = (1, 2, 5, 10, 20, 50)


def support_threshold_sweep(spark: SparkSession, source_dir: str, levels=SUPPORT_LEVELS,
                            min_confidence=DEFAULTS.min_confidence) -> DataFrame:
    """min_support, n_seeds, n_pairs, n_rules at each minimum support.

    One pair pass at the lowest level serves every level: seeds at a higher
    level are a subset, so each pair's weight and rules are re-evaluated
    per level from its buyers and its members' popularity.
    """
    levels = sorted(levels)
    items = materialise(B.basket_items(P.purchases(read_sources(spark, source_dir))))
    stats = I.product_codes(I.flag_seeds(B.product_stats(items), levels[0]))
    rows = I.dealt_pairs(items, stats).groupBy("part", "a", "b").agg(F.count(F.lit(1)).alias("buyers"))
    side = lambda name: I.product_table(stats, F.col("_code").alias(name), F.col("Quantity").alias(f"_q{name}"),
                                        F.col("buyers").alias(f"_b{name}"))
    pairs = rows.join(side("a"), "a").join(side("b"), "b")
    per_level = []
    for s in levels:
        n_seeds = (F.col("_qa") > s).cast("int") + (F.col("_qb") > s).cast("int")
        kept = (n_seeds >= 1) & (F.col("buyers") * n_seeds >= s)
        rules = (ratio_above(F.col("buyers"), F.col("_ba"), min_confidence).cast("int")
                 + ratio_above(F.col("buyers"), F.col("_bb"), min_confidence).cast("int"))
        per_level.append(F.struct(F.lit(s).alias("min_support"), kept.alias("kept"), rules.alias("rules")))
    pair_counts = (pairs.select(F.explode(F.array(*per_level)).alias("_l")).where(F.col("_l.kept"))
                   .groupBy(F.col("_l.min_support").alias("min_support"))
                   .agg(F.count(F.lit(1)).alias("n_pairs"), F.sum("_l.rules").alias("n_rules")))
    seed_counts = (stats.select(F.explode(F.array(*(
        F.struct(F.lit(s).alias("min_support"), (F.col("Quantity") > s).alias("seed")) for s in levels))).alias("_l"))
        .groupBy(F.col("_l.min_support").alias("min_support"))
        .agg(F.count(F.when(F.col("_l.seed"), 1)).alias("n_seeds")))
    level_table = spark.createDataFrame([(s,) for s in levels], "min_support int")
    return (level_table.join(seed_counts, "min_support", "left").join(pair_counts, "min_support", "left")
            .select(F.col("min_support").cast("int").alias("min_support"),
                    F.coalesce("n_seeds", F.lit(0)).cast("bigint").alias("n_seeds"),
                    F.coalesce("n_pairs", F.lit(0)).cast("bigint").alias("n_pairs"),
                    F.coalesce("n_rules", F.lit(0)).cast("bigint").alias("n_rules")))


# -- approximate ------------------------------------------------------------------
def approx_product_buyers(spark: SparkSession, source_dir: str, lg_entries: int = 14) -> DataFrame:
    """ProductID, buyers_estimate from theta sketches (exact below 2**lg_entries buyers)."""
    return A.approx_product_buyers(P.purchases(read_sources(spark, source_dir)), lg_entries=lg_entries)


def approx_basket_size_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """q, n_items for q in 0.5, 0.9, 0.99 and 1.0 (the maximum)."""
    return A.basket_size_quantiles(B.basket_items(P.purchases(read_sources(spark, source_dir))))


def sampled_rule_confidence(spark: SparkSession, source_dir: str, fraction: float = 0.25,
                            seed: int = 17) -> DataFrame:
    """premise, conclusion, confidence, correct, incorrect estimated on a sample of customers.

    Baskets are sampled whole by a hash of the customer id; seeds,
    popularity and confidences are all computed within the sample.
    """
    purchases_df = P.purchases(read_sources(spark, source_dir))
    sample = purchases_df.where(A.in_sample(F.col("CustomerID"), fraction, seed))
    return mine_purchases(sample, DEFAULTS).scored.select("premise", "conclusion", "confidence", "correct",
                                                          "incorrect")


def approx_top_pairs(spark: SparkSession, source_dir: str, n: int = 20, buyers_per_premise: int = 1024,
                     candidates_per_result: int = 5) -> DataFrame:
    """rank, a, b, buyers_estimate of the most co-bought pairs, without counting every pair.

    A sample of each product's buyers ranks the pairs; the best
    ``n * candidates_per_result`` are rescored over all baskets with
    theta-sketch intersections.  Only products of these pairs get a sketch.
    """
    purchases_df = P.purchases(read_sources(spark, source_dir))
    items = materialise(B.basket_items(purchases_df))
    stats = B.product_stats(items).withColumn("is_seed", F.lit(1))
    pairs = A.sampled_confidences(items, stats, buyers_per_premise, both_ways=False).select(
        F.least("premise_item", "conclusion").alias("a"), F.greatest("premise_item", "conclusion").alias("b"),
        F.col("buyers_estimate").alias("_sampled"))
    candidates = materialise(top_n(pairs, n * candidates_per_result, (F.desc("_sampled"), F.asc("a"), F.asc("b"))).select("a", "b"))
    named = candidates.select(F.explode(F.array("a", "b")).alias("ProductID")).distinct()
    buyers = items.join(F.broadcast(named), "ProductID", "left_semi")
    scored = A.sketch_pair_buyers(candidates, A.product_buyer_sketches(buyers))
    return top_n(scored, n, (F.desc("buyers_estimate"), F.asc("a"), F.asc("b"))).select(
        "rank", "a", "b", "buyers_estimate")


def approx_rule_confidence_sketch(spark: SparkSession, source_dir: str, buyers_per_premise: int = 1024) -> DataFrame:
    """premise, conclusion, confidence_estimate, buyers_estimate of candidate pair rules.

    Each premise is represented by about ``buyers_per_premise`` of its buyers.
    Only rules that none of these follows are missing, which is unlikely above a
    confidence of 10 / ``buyers_per_premise``.
    """
    items = materialise(B.basket_items(P.purchases(read_sources(spark, source_dir))))
    return A.sampled_confidences(items, I.flag_seeds(B.product_stats(items)), buyers_per_premise).select(
        F.array("premise_item").alias("premise"), "conclusion", "confidence_estimate", "buyers_estimate")


def significant_rules(spark: SparkSession, source_dir: str, max_false_share: float = 0.05) -> DataFrame:
    """if_bought, then_also, confidence, buyers, log10_p of the kept rules that chance does not explain.

    All pairs of products count as tested, not only those with a seed, so every pair is mined.
    """
    m = mine(read_sources(spark, source_dir), RuleParams(min_support=0))
    n_baskets = m.items.select("CustomerID").distinct().count()
    found = significant_counts(m.pairs, m.stats.count(), n_baskets, max_false_share)
    kept = kept_from_counts(m.stats.drop("is_seed"), m.pairs, DEFAULTS)[1]
    conclusion = I.product_table(m.stats, F.col("ProductID").alias("conclusion"), F.col("buyers").alias("_c"))
    premise_buyers = F.col("correct") + F.col("incorrect")
    return (kept.join(conclusion, "conclusion")
            .select(F.col("premise")[0].alias("if_bought"), F.col("conclusion").alias("then_also"), "confidence",
                    F.col("correct").alias("buyers"), F.least(premise_buyers, "_c").alias("low"),
                    F.greatest(premise_buyers, "_c").alias("high"))
            .join(found, ["buyers", "low", "high"]).select("if_bought", "then_also", "confidence", "buyers", "log10_p"))
