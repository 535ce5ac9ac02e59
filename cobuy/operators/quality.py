"""Source-integrity checks: the defects that silently change the job's result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.operators.prepare import distinct_lines
from cobuy.sources.tables import Sources


def orphan_sale_lines(src: Sources) -> DataFrame:
    """Sale lines (one per id) that the inner joins drop, with the first missing link.

    reason: ``no_sale`` (no sale header), ``no_customer`` (the sale has no
    contact) or ``no_stock`` (no stock row), tested in that order.
    """
    lines = distinct_lines(src.sale_details, ["sales_master_id", "inventory_id", "item_id"])
    sales = src.sales_master.select(F.col("id").alias("_sale_id"), F.col("customer_id").alias("_contact_id"))
    contacts = src.contacts_master.select(F.col("id").alias("_contact_ok"))
    sale_ok = (sales.join(contacts, sales["_contact_id"] == contacts["_contact_ok"], "left")
               .select("_sale_id", F.col("_contact_ok").isNotNull().alias("_has_customer")))
    stock = src.inventory_master.select(F.col("id").alias("_stock_id")).distinct()
    checked = (lines.join(sale_ok, lines["sales_master_id"] == sale_ok["_sale_id"], "left")
               .join(stock, lines["inventory_id"] == stock["_stock_id"], "left"))
    reason = (F.when(F.col("_sale_id").isNull(), F.lit("no_sale"))
              .when(~F.col("_has_customer"), F.lit("no_customer"))
              .when(F.col("_stock_id").isNull(), F.lit("no_stock")))
    return (checked.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("id", "sales_master_id", "inventory_id", "item_id", "reason"))


def wrong_key_stock(inventory: DataFrame, lookup: DataFrame, lookup_key: str = "category_code") -> DataFrame:
    """Stock rows whose category id matches code-list rows, but only rows of another list."""
    codes = (lookup.groupBy("id")
             .agg(F.max((F.col("lookup_key") == F.lit(lookup_key)).cast("int")).alias("_right_key")))
    return (inventory.join(codes, inventory["category_code_id"] == codes["id"], "inner")
            .where(F.col("_right_key") == 0).select(inventory["id"]))


def data_quality_report(src: Sources, lines: DataFrame, lookup_key: str = "category_code",
                        delivery: str = "DELIVERY") -> DataFrame:
    """Ten named counts of source defects; every check always has a row.

    ``lines`` is the joined sale lines (six named columns).
    """
    details = src.sale_details.agg(
        (F.count(F.lit(1)) - F.countDistinct("id")).alias("repeated_line_rows"))
    orphans = orphan_sale_lines(src).agg(
        F.sum((F.col("reason") == "no_sale").cast("bigint")).alias("lines_no_sale"),
        F.sum((F.col("reason") == "no_customer").cast("bigint")).alias("lines_no_customer"),
        F.sum((F.col("reason") == "no_stock").cast("bigint")).alias("lines_no_stock"))
    line_checks = lines.agg(
        F.sum(F.col("ProductID").isNull().cast("bigint")).alias("lines_null_product"),
        F.sum((F.col("CategoryID") == F.lit(delivery)).cast("bigint")).alias("lines_delivery"),
        F.sum(F.col("CategoryID").isNull().cast("bigint")).alias("lines_null_category"))
    sales = src.sales_master.agg(F.sum(F.col("customer_id").isNull().cast("bigint")).alias("sales_null_customer"))
    contacts = src.contacts_master.agg(
        F.sum(F.col("customerID").isNull().cast("bigint")).alias("contacts_null_number"))
    wrong = wrong_key_stock(src.inventory_master, src.lookup_master, lookup_key).agg(
        F.count(F.lit(1)).alias("stock_wrong_key"))
    parts = [details, orphans, line_checks, sales, contacts, wrong]
    stacked = None
    for part in parts:
        rows = part.select(F.explode(F.array(*(
            F.struct(F.lit(c).alias("check"), F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("n"))
            for c in part.columns))).alias("_r")).select("_r.check", "_r.n")
        stacked = rows if stacked is None else stacked.unionByName(rows)
    return stacked


def duplicate_customer_accounts(contacts: DataFrame) -> DataFrame:
    """Customer numbers held by two or more contact rows, with those rows' ids ascending."""
    return (contacts.where(F.col("customerID").isNotNull())
            .groupBy("customerID")
            .agg(F.count(F.lit(1)).alias("n_contacts"), F.array_sort(F.collect_list("id")).alias("contact_ids"))
            .where(F.col("n_contacts") >= 2))


def item_description_conflicts(lines: DataFrame) -> DataFrame:
    """Product codes sold under two or more distinct descriptions (compared exactly)."""
    pairs = lines.where(F.col("ProductID").isNotNull() & F.col("ProductDesc").isNotNull()).select(
        "ProductID", "ProductDesc").distinct()
    return (pairs.groupBy("ProductID")
            .agg(F.count(F.lit(1)).alias("n_descriptions"), F.array_sort(F.collect_list("ProductDesc")).alias("descriptions"))
            .where(F.col("n_descriptions") >= 2))


def product_labels(lines: DataFrame) -> DataFrame:
    """Label per product: 'code:description' with its smallest description, or the code alone."""
    return (lines.where(F.col("ProductID").isNotNull())
            .groupBy("ProductID").agg(F.min("ProductDesc").alias("description"))
            .withColumn("label", F.when(F.col("description").isNull(), F.col("ProductID"))
                        .otherwise(F.concat(F.col("ProductID"), F.lit(":"), F.col("description")))))
