"""How well rules and suggestions do on purchases and customers that they were not made from."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.functions.fractions import ratio, ratio_above
from cobuy.functions.text import parse_published_time
from cobuy.operators import baskets as B
from cobuy.operators import prepare as P
from cobuy.operators.itemsets import dealt_pairs, product_codes, product_table
from cobuy.operators.outcome import rule_outcomes
from cobuy.operators.recommend import customer_suggestions
from cobuy.operators.similar import basket_neighbours, most_bought_missing, similar_suggestions
from cobuy.params import RuleParams
from cobuy.plans.mining import Mined, mine
from cobuy.session import fresh_dir, materialise
from cobuy.sources.tables import read_published_rules, read_sources

#: Sales before this time are history; later ones show what customers did next.
DEFAULT_CUTOFF = datetime(2025, 7, 1, tzinfo=timezone.utc)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TimeSplit:
    """Rules mined from the sales before a time, and the products that customers bought from then on."""

    history: Mined
    later: DataFrame


def split_by_time(spark: SparkSession, source_dir: str, cutoff: datetime, params: RuleParams = RuleParams()) -> TimeSplit:
    """The split at ``cutoff``.  Sales without a date are on neither side."""
    src = read_sources(spark, source_dir)
    before = src.with_sales(src.sales_master.where(F.col("sale_date") < F.lit(cutoff)))
    after = src.with_sales(src.sales_master.where(F.col("sale_date") >= F.lit(cutoff)))
    later = materialise(P.purchase_lines(after, params).select("CustomerID", "ProductID").distinct())
    return TimeSplit(mine(before, params), later)


def hit_rate(suggestions: DataFrame, later: DataFrame) -> DataFrame:
    """n_suggested, n_evaluated, n_hits and hit_rate of (CustomerID, ProductID) suggestions, in one row.

    Evaluated are customers who bought anything later; a hit is one who bought a suggested product.
    """
    bought = later.select("CustomerID", "ProductID", F.lit(True).alias("_hit"))
    active = later.select("CustomerID").distinct().withColumn("_active", F.lit(True))
    customers = (suggestions.select("CustomerID", "ProductID").join(bought, ["CustomerID", "ProductID"], "left")
                 .groupBy("CustomerID").agg(F.max("_hit").alias("_hit")).join(active, "CustomerID", "left"))
    counts = customers.agg(F.count(F.lit(1)).alias("n_suggested"), F.count("_active").alias("n_evaluated"),
                           F.count("_hit").alias("n_hits"))
    return counts.withColumn("hit_rate", ratio(F.col("n_hits"), F.col("n_evaluated")))


def suggestion_hit_rate(spark: SparkSession, source_dir: str, cutoff: datetime = DEFAULT_CUTOFF, n: int = 5) -> DataFrame:
    """n_suggested, n_evaluated, n_hits, hit_rate of the rules' suggestions, made from the sales before ``cutoff``."""
    split = split_by_time(spark, source_dir, cutoff)
    return hit_rate(customer_suggestions(split.history.items, split.history.kept, n), split.later)


def _model_suggestions(history: Mined, n: int) -> DataFrame:
    neighbours = materialise(basket_neighbours(history.items, history.stats))
    return materialise(similar_suggestions(history.items, neighbours, history.stats, n))


def _compared(split: TimeSplit, suggestions: DataFrame, n: int) -> DataFrame:
    history = split.history
    methods = {"model": suggestions, "rules": customer_suggestions(history.items, history.kept, n),
               "most bought": most_bought_missing(history.items, history.stats, n)}
    return reduce(DataFrame.unionByName, (hit_rate(found, split.later).select(F.lit(name).alias("method"), "*")
                                          for name, found in methods.items()))


def suggestion_methods(spark: SparkSession, source_dir: str, cutoff: datetime = DEFAULT_CUTOFF, n: int = 5) -> DataFrame:
    """method, n_suggested, n_evaluated, n_hits, hit_rate of the model, the rules and the most bought products."""
    split = split_by_time(spark, source_dir, cutoff)
    return _compared(split, _model_suggestions(split.history, n), n)


def learned_suggestions(spark: SparkSession, source_dir: str, cutoff: datetime = DEFAULT_CUTOFF, n: int = 5,
                        report_dir: str | None = None) -> DataFrame:
    """CustomerID, rank, ProductID, score: the model's suggestions to every customer with a history before ``cutoff``.

    The hit rates of the model, the rules and the most bought products on later purchases are logged
    and written as Parquet to ``report_dir`` (a new folder by default).  They do not change the suggestions.
    """
    split = split_by_time(spark, source_dir, cutoff)
    suggestions = _model_suggestions(split.history, n)
    report_dir = report_dir or fresh_dir(spark, "suggestion-report")
    _compared(split, suggestions, n).coalesce(1).write.parquet(report_dir)
    for row in spark.read.parquet(report_dir).collect():  # one row per method
        log.info("%s: %s of %s customers bought a suggested product", row["method"], row["n_hits"], row["n_evaluated"])
    return suggestions


def crossfold_confidence(spark: SparkSession, source_dir: str, n_folds: int = 5, params: RuleParams = RuleParams()) -> DataFrame:
    """if_bought, then_also, n_kept, buyers, correct, test_confidence, full_confidence of cross-validated rules.

    Customers are dealt into ``n_folds`` folds by their number.  Each fold tests the rules that the other
    folds' customers give.  Pairs are counted once, by fold, and the counts without a fold
    follow by subtraction, so no fold is mined on its own.
    """
    lines = P.purchase_lines(read_sources(spark, source_dir), params).select("CustomerID", "ProductID", F.lit(1).alias("Quantity"))
    items = materialise(B.basket_items(lines).withColumn("fold", F.pmod(F.col("CustomerID"), F.lit(n_folds))))
    folds, fold = range(n_folds), F.col("fold")
    per_fold = lambda value: F.array(*(F.coalesce(F.sum(F.when(fold == f, value)), F.lit(0)) for f in folds))
    without = lambda total, counts: F.array(*(F.col(total) - F.col(counts)[f] for f in folds))
    stats = items.groupBy("ProductID").agg(per_fold(F.col("lines")).alias("_lines"), F.sum("lines").alias("_all_lines"),
                                           per_fold(F.lit(1)).alias("in_fold"), F.count(F.lit(1)).alias("buyers"))
    stats = stats.withColumn("seeds", F.transform(without("_all_lines", "_lines"), lambda n: n > params.min_support))
    stats = product_codes(stats.withColumn("others", without("buyers", "in_fold"))
                          .withColumn("is_seed", F.exists("seeds", lambda s: s).cast("int")).drop("_lines", "_all_lines"))
    pairs = (dealt_pairs(items, stats, basket_columns=("fold",)).groupBy("part", "a", "b")
             .agg(per_fold(F.lit(1)).alias("both"), F.count(F.lit(1)).alias("all_both")))
    rules = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("p"), F.col("b").alias("c")),
                                           F.struct(F.col("b").alias("p"), F.col("a").alias("c")))).alias("_r"), "both", "all_both")
    premise = product_table(stats, F.col("_code").alias("p"), F.col("ProductID").alias("if_bought"), "buyers", "in_fold", "others",
                            F.col("seeds").alias("p_seeds"))
    conclusion = product_table(stats, F.col("_code").alias("c"), F.col("ProductID").alias("then_also"), F.col("seeds").alias("c_seeds"))
    scored = rules.select("_r.*", "both", "all_both").join(premise, "p").join(conclusion, "c")
    kept = [(F.col("p_seeds")[f] | F.col("c_seeds")[f])
            & ratio_above(F.col("all_both") - F.col("both")[f], F.col("others")[f], params.min_confidence) for f in folds]
    tested = lambda counts: sum((F.when(F.col("_kept")[f], F.col(counts)[f]).otherwise(0) for f in folds), F.lit(0).cast("bigint"))
    return (scored.where(reduce(Column.__or__, kept)).withColumn("_kept", F.array(*kept))
            .select("if_bought", "then_also", F.size(F.filter("_kept", lambda k: k)).alias("n_kept"),
                    tested("in_fold").alias("buyers"), tested("both").alias("correct"),
                    ratio(F.col("all_both"), F.col("buyers")).alias("full_confidence"))
            .select("if_bought", "then_also", "n_kept", "buyers", "correct",
                    ratio(F.col("correct"), F.col("buyers")).alias("test_confidence"), "full_confidence"))


def published_rules_outcome(spark: SparkSession, source_dir: str) -> DataFrame:
    """if_bought, then_also, reached, followed, others, others_followed, follow_rate, other_rate of each published rule.

    Shows whether customers who held a rule's premise when it was first published went on to buy its conclusion,
    and how many did so to whom the rule did not apply.  Rules without a readable time are left out.
    """
    rules = (read_published_rules(spark, source_dir).groupBy("if_bought", "then_also")
             .agg(F.min(parse_published_time(F.col("created_at"))).alias("since")).where(F.col("since").isNotNull())
             .withColumn("premise", F.split("if_bought", ", ")))
    return rule_outcomes(rules, P.purchase_lines(read_sources(spark, source_dir), sale_columns=("sale_date",)))
