"""The rules of a series of past runs, from one pass over the pairs.

A customer's basket holds a product from the first run after one of its lines was recorded,
and a pair from the later of two such runs on.  Counting buyers by that run gives the counts
of every run as running totals, so pairs are made once, not once for each run.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cobuy.functions.fractions import ratio, ratio_above
from cobuy.operators import prepare as P
from cobuy.operators.itemsets import dealt_pairs, product_codes, product_table
from cobuy.params import RuleParams
from cobuy.plans.publish import PREVIOUS_RUN_CUTOFF
from cobuy.session import materialise
from cobuy.sources.tables import read_sources

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _micros(time: datetime | timedelta) -> int:
    return (time - _EPOCH if isinstance(time, datetime) else time) // timedelta(microseconds=1)


def _running(table: DataFrame, keys: list[str], counts: list[str], n_runs: int) -> DataFrame:
    """Arrays with the running total of each count at runs 0 to ``n_runs`` - 1, from a row for each key and run."""
    runs = F.sequence(F.lit(0), F.lit(n_runs - 1))
    found = table.groupBy(*keys).agg(F.collect_list(F.struct("run", *counts)).alias("_runs"))

    def totals(name: str) -> Column:
        until = lambda run: F.filter("_runs", lambda r: r["run"] <= run)
        return F.transform(runs, lambda run: F.aggregate(until(run), F.lit(0).cast("bigint"), lambda s, r: s + r[name]))

    return found.select(*keys, *(totals(c).alias(c) for c in counts))


def kept_series(lines: DataFrame, n_runs: int, params: RuleParams = RuleParams()) -> DataFrame:
    """if_bought, then_also, first_run, last_run and last_confidence of each unbroken series of runs that kept a rule.

    ``lines``: CustomerID, ProductID and ``run``, the first run (from 0) that saw the purchase line.
    """
    items = materialise(lines.groupBy("CustomerID", "ProductID", "run").agg(F.count(F.lit(1)).alias("lines"))
                        .groupBy("CustomerID", "ProductID").agg(
                            F.min("run").alias("since"), F.collect_list(F.struct("run", "lines")).alias("_lines")))
    bought = items.select("ProductID", F.col("since").alias("run"), F.lit(1).alias("buyers"), F.lit(0).alias("lines")).unionByName(
        items.select("ProductID", F.inline("_lines")).select("ProductID", "run", F.lit(0).alias("buyers"), "lines"))
    by_run = bought.groupBy("ProductID", "run").agg(F.sum("buyers").alias("buyers"), F.sum("lines").alias("lines"))
    # The first run at which a product can seed: the number of runs before it is popular enough.
    products = product_codes(_running(by_run, ["ProductID"], ["buyers", "lines"], n_runs).select(
        "ProductID", F.col("buyers").cast("array<int>").alias("buyers"),
        F.size(F.filter("lines", lambda n: n <= params.min_support)).alias("seeds_from"))
        .withColumn("is_seed", (F.col("seeds_from") < n_runs).cast("int")))

    pairs = (dealt_pairs(items, products, item_columns=("since",))
             .groupBy("part", "a", "b", F.greatest("a_since", "b_since").alias("run")).agg(F.count(F.lit(1)).alias("_new")))
    in_order = Window.partitionBy("part", "a", "b").orderBy("run")
    # A pair's count holds until the run before its next change.
    steady = pairs.select("a", "b", "run", F.sum("_new").over(in_order).alias("both"),
                          (F.lead("run", 1, n_runs).over(in_order) - 1).alias("until"))
    rules = steady.select("run", "until", "both", F.explode(F.array(
        F.struct(F.col("a").alias("p"), F.col("b").alias("c")),
        F.struct(F.col("b").alias("p"), F.col("a").alias("c")))).alias("_r")).select("_r.*", "run", "until", "both")
    premise = product_table(products, F.col("_code").alias("p"), F.col("ProductID").alias("if_bought"), "buyers", F.col("seeds_from").alias("_ps"))
    conclusion = product_table(products, F.col("_code").alias("c"), F.col("ProductID").alias("then_also"), F.col("seeds_from").alias("_cs"))
    start = F.greatest("run", F.least("_ps", "_cs"))
    buyers = lambda run: F.get("buyers", run)
    # While a pair's count is steady its confidence only falls, so rules below the bound at the start are out.
    likely = (rules.join(premise, "p").join(conclusion, "c").withColumn("run", start).where("run <= until")
              .where(ratio_above(F.col("both"), buyers(F.col("run")), params.min_confidence)))
    seeds = (F.col("_ps") <= F.col("at")).cast("int") + (F.col("_cs") <= F.col("at")).cast("int")
    kept = (likely.withColumn("at", F.explode(F.sequence("run", "until")))
            .where(ratio_above(F.col("both"), buyers(F.col("at")), params.min_confidence)
                   & (F.col("both") * seeds >= params.min_support))
            .select("if_bought", "then_also", "at", ratio(F.col("both"), buyers(F.col("at"))).alias("confidence")))
    place = F.row_number().over(Window.partitionBy("if_bought", "then_also").orderBy("at"))
    return (kept.withColumn("_series", F.col("at") - place).groupBy("if_bought", "then_also", "_series")
            .agg(F.min("at").alias("first_run"), F.max("at").alias("last_run"), F.max_by("confidence", "at").alias("last_confidence"))
            .drop("_series"))


def rule_history(spark: SparkSession, source_dir: str, last_run: datetime = PREVIOUS_RUN_CUTOFF, n_runs: int = 52,
                 every: timedelta = timedelta(days=7)) -> DataFrame:
    """if_bought, then_also, kept_from, kept_until, last_confidence: when each rule was in force.

    The runs are at ``last_run`` and each ``every`` earlier, ``n_runs`` in all; each sees the lines recorded by
    then.  A rule that drops out and returns has a row for each series of runs.
    """
    first, step = _micros(last_run) - (n_runs - 1) * _micros(every), _micros(every)
    src = read_sources(spark, source_dir)
    recorded = src.with_details(src.sale_details.where(F.col("created_at") <= F.lit(last_run)))
    late = F.greatest(F.unix_micros("created_at") - F.lit(first), F.lit(0)) + F.lit(step - 1)
    lines = P.purchase_lines(recorded, line_columns=("created_at",)).select(
        "CustomerID", "ProductID", F.call_function("div", late, F.lit(step)).cast("int").alias("run"))
    time = lambda run: F.timestamp_micros(F.lit(first) + F.col(run) * F.lit(step))
    return kept_series(lines, n_runs).select("if_bought", "then_also", time("first_run").alias("kept_from"),
                                             time("last_run").alias("kept_until"), "last_confidence")
