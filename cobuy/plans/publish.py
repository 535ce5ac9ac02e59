"""Publishing jobs: the weekly refresh and its load forms.

Every job computes and materialises all rules before it touches the
target, then switches the target in one step (see ``cobuy.sinks.folder``),
reads it back and checks it: the ids must be exactly 1..n.  A failed or
stopped run leaves the previous table current, so a rerun with the same
``run_ts`` on unchanged inputs gives the table one clean run gives.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.functions.fractions import ratio, ratio_above
from cobuy.functions.text import parse_published_time, utc_text
from cobuy.operators import prepare as P
from cobuy.operators.itemsets import dealt_pairs, product_codes, product_table
from cobuy.params import RuleParams
from cobuy.plans import jobs
from cobuy.plans.mining import mine, published_rules
from cobuy.schemas import APPEND_RULES, PUBLISHED_RULES, PURCHASES
from cobuy.session import fresh_dir, materialise
from cobuy.sinks.folder import FolderTable
from cobuy.sources import csv as csv_io
from cobuy.sources.tables import read_published_rules, read_sources


class PublishCheckFailed(RuntimeError):
    """The table read back after publishing is not the table that was written."""


def check_published(table: DataFrame, expected_rows: int | None = None) -> int:
    """Raise unless ids are exactly 1..n (and n equals ``expected_rows`` when given)."""
    row = table.agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("lo"), F.max("id").alias("hi"),
                    F.count_distinct("id").alias("ids")).first()
    n = row["n"]
    if n and (row["lo"] != 1 or row["hi"] != n or row["ids"] != n):
        raise PublishCheckFailed(f"published ids are not 1..{n}: min {row['lo']}, max {row['hi']}, distinct {row['ids']}")
    if expected_rows is not None and n != expected_rows:
        raise PublishCheckFailed(f"published {n} rows, expected {expected_rows}")
    return n


def _target(spark: SparkSession, target: str | None, purpose: str) -> FolderTable:
    return FolderTable(spark, target or fresh_dir(spark, purpose))


def publish_replace(spark: SparkSession, rules: DataFrame, target: str) -> DataFrame:
    """Replace ``target`` (schema included) with ``rules`` in one load; returns the table read back.

    The written rows are checked before they become the current table.
    """
    table = FolderTable(spark, target)
    expected = rules.count()
    table.replace(rules, check=lambda written: check_published(written, expected))
    return table.read()


def weekly_rules_refresh(spark: SparkSession, source_dir: str, target: str | None = None,
                         run_ts: datetime | None = None, params: RuleParams = jobs.DEFAULTS) -> DataFrame:
    """Mine, rank and publish the five-column rules table; returns it as read back.

    ``target`` defaults to a new folder under the session's shared folder.
    """
    rules = jobs.ranked_published_rules(spark, source_dir, run_ts, params)
    return publish_replace(spark, rules, _target(spark, target, "rules").path)


def top5_seeded_rules_refresh(spark: SparkSession, source_dir: str, target: str | None = None,
                              run_ts: datetime | None = None) -> DataFrame:
    """The refresh with only the five most popular products as seeds, published once."""
    return weekly_rules_refresh(spark, source_dir, target, run_ts, RuleParams(seed_top_n=5))


def rules_refresh_parameterised(spark: SparkSession, source_dir: str, target: str | None = None,
                                run_ts: datetime | None = None, lookup_key: str = "category_code",
                                excluded_categories=("DELIVERY",), min_support: int = 1, max_len: int = 2,
                                min_confidence="0.4", holdout_excluded=(0, 199), seed_top_n: int | None = None,
                                ) -> DataFrame:
    """The refresh with every choice as a parameter; the defaults reproduce the weekly refresh."""
    params = RuleParams(lookup_key=lookup_key, excluded_categories=tuple(excluded_categories),
                        min_support=min_support, max_len=max_len, min_confidence=min_confidence,
                        holdout_excluded=tuple(holdout_excluded), seed_top_n=seed_top_n)
    return weekly_rules_refresh(spark, source_dir, target, run_ts, params)


#: Cut-off of the previously published weekly run.
PREVIOUS_RUN_CUTOFF = datetime(2025, 12, 29, 0, 0, 0, tzinfo=timezone.utc)


def rules_as_of_cutoff(spark: SparkSession, source_dir: str, cutoff: datetime = PREVIOUS_RUN_CUTOFF) -> DataFrame:
    """The ranked rules a run at ``cutoff`` would have published (run_ts = cutoff).

    Only sale lines recorded at or before the cut-off are used (late
    records of earlier sales included only once recorded); the other
    tables are used whole.
    """
    src = read_sources(spark, source_dir)
    lines = src.sale_details.where(F.col("created_at") <= F.lit(cutoff))
    return published_rules(mine(src.with_details(lines)).kept, cutoff)


def weekly_rules_append(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Empty the two-column rules table keeping its definition and load every kept rule.

    The empty-and-load happens as one switch, and the rows are written in
    parallel batches.  Returns the target as read back.
    """
    rules = jobs.ranked_published_rules(spark, source_dir).select(*APPEND_RULES.fieldNames())
    table = _target(spark, target, "rules-append")
    table.truncate_reload(rules)
    return table.read()


def append_rules(spark: SparkSession, source_dir: str, target: str) -> DataFrame:
    """Append this run's kept rules as (if_bought, then_also) rows to ``target``; returns it read back."""
    rules = jobs.ranked_published_rules(spark, source_dir).select(*APPEND_RULES.fieldNames())
    table = FolderTable(spark, target)
    table.append(rules)
    return table.read()


def truncate_reload_rules(spark: SparkSession, source_dir: str, target: str,
                          run_ts: datetime | None = None) -> DataFrame:
    """Empty ``target`` keeping its definition, then load this run's formatted rules."""
    rules = jobs.ranked_published_rules(spark, source_dir, run_ts)
    table = FolderTable(spark, target)
    expected = rules.count()
    table.truncate_reload(rules, check=lambda written: check_published(written, expected))
    return table.read()


def upsert_rules(spark: SparkSession, source_dir: str, target: str, run_ts: datetime | None = None) -> DataFrame:
    """Merge this run's rules into the published table at ``target`` as one commit.

    Rules still kept keep their earliest first-publication time; new rules
    get ``run_ts``; rules no longer kept are removed.  Ids and order are
    those of this run.
    """
    table = FolderTable(spark, target)
    stamp = F.lit(utc_text(run_ts or jobs.DEFAULT_RUN_TS))
    new = jobs.ranked_published_rules(spark, source_dir, run_ts).select("id", "if_bought", "then_also")
    old = table.read(PUBLISHED_RULES)
    first_seen = (old.where(parse_published_time(F.col("created_at")).isNotNull())
                  .groupBy("if_bought", "then_also")
                  .agg(F.min_by("created_at", parse_published_time(F.col("created_at"))).alias("_first")))
    merged = (new.join(first_seen, ["if_bought", "then_also"], "left")
              .select("id", "if_bought", "then_also", F.coalesce("_first", stamp).alias("created_at"),
                      stamp.alias("updated_at")))
    return publish_replace(spark, materialise(merged), target)


def published_rules_readback(spark: SparkSession, source_dir: str) -> DataFrame:
    """id, premise, then_also, created_at, updated_at of the published rules, times parsed."""
    return read_rules_table(read_published_rules(spark, source_dir))


def read_rules_table(table: DataFrame) -> DataFrame:
    """A stored rules table for downstream use: premise split into codes, times parsed as UTC."""
    return table.select("id", F.split(F.col("if_bought"), ", ").alias("premise"), "then_also",
                        parse_published_time(F.col("created_at")).alias("created_at"),
                        parse_published_time(F.col("updated_at")).alias("updated_at"))


def rules_week_over_week_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """if_bought, then_also, status, new_id, old_id comparing this run with the published table."""
    new = jobs.ranked_published_rules(spark, source_dir).select("if_bought", "then_also", F.col("id").alias("new_id"))
    old = (read_published_rules(spark, source_dir).groupBy("if_bought", "then_also")
           .agg(F.min("id").alias("old_id")))
    both = new.join(old, ["if_bought", "then_also"], "full_outer")
    status = (F.when(F.col("old_id").isNull(), F.lit("added"))
              .when(F.col("new_id").isNull(), F.lit("dropped")).otherwise(F.lit("kept")))
    return both.select("if_bought", "then_also", status.alias("status"), "new_id", "old_id")


def rules_csv_export(spark: SparkSession, source_dir: str, folder: str | None = None,
                     run_ts: datetime | None = None) -> DataFrame:
    """Export the ranked rules as a CSV folder with a header and read them back by schema."""
    rules = jobs.ranked_published_rules(spark, source_dir, run_ts)
    return csv_io.csv_roundtrip(rules, folder or fresh_dir(spark, "rules-csv"), PUBLISHED_RULES)


def purchases_csv_snapshot(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Snapshot the purchases as CSV with a header and reload them with the declared schema."""
    return csv_io.csv_roundtrip(jobs.purchases(spark, source_dir), folder or fresh_dir(spark, "purchases-csv"),
                                PURCHASES)


def sale_details_ingest(spark: SparkSession, source_dir: str, clean_path: str | None = None,
                        quarantine_path: str | None = None) -> DataFrame:
    """Validate the raw sale lines, quarantine bad ones and return the clean lines table."""
    from cobuy.sources.ingest import ingest_sale_lines, read_sale_lines
    src = read_sources(spark, source_dir)
    lines = read_sale_lines(spark, f"{source_dir.rstrip('/')}/sale_details.parquet")
    clean, _ = ingest_sale_lines(lines, src.sales_master, src.inventory_master,
                                 clean_path or fresh_dir(spark, "sale-lines-clean"),
                                 quarantine_path or fresh_dir(spark, "sale-lines-quarantine"))
    return clean


def rule_drift(spark: SparkSession, source_dir: str, cutoff: datetime = PREVIOUS_RUN_CUTOFF) -> DataFrame:
    """if_bought, then_also, confidence, previous_confidence, change, status per rule kept in either run.

    Compares this run with a run at ``cutoff`` (lines recorded after it left out).
    status tells which run kept the rule: 'new', 'gone' or 'both'.  Both
    confidences are given wherever they exist, also for the run that did not
    keep the rule, so a rule that fell just below the threshold shows by how much.
    """
    early = F.coalesce(F.col("created_at") <= F.lit(cutoff), F.lit(False))
    lines = P.purchase_lines(read_sources(spark, source_dir), line_columns=("created_at",))
    items = materialise(lines.groupBy("CustomerID", "ProductID").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(early).alias("early_lines")).withColumn("early", F.col("early_lines") > 0))
    params = RuleParams()
    # The earlier run saw a part of the lines, so its seeds, baskets and pairs are among those of this run.
    stats = product_codes(items.groupBy("ProductID").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if("early").alias("early_buyers"),
        (F.sum("lines") > params.min_support).cast("int").alias("is_seed"),
        (F.sum("early_lines") > params.min_support).alias("early_seed")))
    pairs = (dealt_pairs(items, stats, item_columns=("early",)).groupBy("part", "a", "b")
             .agg(F.count(F.lit(1)).alias("both"), F.count_if(F.col("a_early") & F.col("b_early")).alias("early_both")))
    rules = pairs.select("both", "early_both", F.explode(F.array(
        F.struct(F.col("a").alias("p"), F.col("b").alias("c")),
        F.struct(F.col("b").alias("p"), F.col("a").alias("c")))).alias("_r")).select("_r.*", "both", "early_both")
    premise = product_table(stats, F.col("_code").alias("p"), F.col("ProductID").alias("if_bought"), "buyers", "early_buyers",
                            F.col("early_seed").alias("_ps"))
    conclusion = product_table(stats, F.col("_code").alias("c"), F.col("ProductID").alias("then_also"), F.col("early_seed").alias("_cs"))
    existed = (F.col("early_both") > 0) & (F.col("_ps") | F.col("_cs"))
    now = ratio_above(F.col("both"), F.col("buyers"), params.min_confidence)
    before = existed & ratio_above(F.col("early_both"), F.col("early_buyers"), params.min_confidence)
    return (rules.join(premise, "p").join(conclusion, "c").where(now | before)
            .withColumn("status", F.when(~before, "new").when(~now, "gone").otherwise("both"))
            .withColumn("confidence", ratio(F.col("both"), F.col("buyers")))
            .withColumn("previous_confidence", F.when(existed, ratio(F.col("early_both"), F.col("early_buyers"))))
            .select("if_bought", "then_also", "confidence", "previous_confidence",
                    (F.col("confidence") - F.col("previous_confidence")).alias("change"), "status"))
