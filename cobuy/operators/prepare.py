"""From the raw ERP tables to purchases: the job's source query and cleaning.

The source query joins every sale line to its sale header, the sale's
contact, the line's stock row and the stock row's category:

* sale lines repeated with the same id are one line;
* inner joins drop lines whose sale, contact or stock row is missing;
* the category comes through a left join on the code list, with the
  lookup-key test inside the join, so an unknown category is null;
* the product is the line's item code as typed, the customer is the
  contact's customer number and the order is the sale number.

Scale notes: the sale lines are the only large input.  Sale headers and
contacts are joined first (both keyed by id).  The lines are hash
partitioned once on ``sales_master_id``: copies of a line share it, so the
de-duplication and the join with the sales both use that one shuffle.  The
stock rows and code list are bounded by the catalogue and are broadcast
when their runtime size allows it (AQE).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.params import RuleParams
from cobuy.sources.tables import Sources

LINE_COLUMNS = ("OrderID", "CustomerID", "QtyOrdered", "ProductID", "CategoryID", "ProductDesc")
PURCHASE_KEYS = ("CustomerID", "ProductID", "CategoryID", "OrderID")


def distinct_lines(sale_details: DataFrame, columns=None) -> DataFrame:
    """One row per sale line id, keeping ``columns`` (all by default).

    Rows repeated under one id are identical copies, so a plain
    ``distinct`` over the id and the needed columns removes them; it runs
    as a hash aggregate with map-side combining and reads only those
    columns.
    """
    if columns is None:
        return sale_details.distinct()
    return sale_details.select("id", *columns).distinct()


def item_categories(inventory: DataFrame, lookup: DataFrame, lookup_key: str = "category_code") -> DataFrame:
    """Each stock row with its category from the code list.

    The key test sits in the join condition, so a stock row pointing at a
    code of another list (or at nothing) keeps a null category.  Values are
    used exactly as stored.
    """
    codes = lookup.select(F.col("id").alias("_code_id"), F.col("lookup_key").alias("_code_key"),
                          F.col("lookup_value").alias("category"))
    on = (inventory["category_code_id"] == codes["_code_id"]) & (codes["_code_key"] == F.lit(lookup_key))
    return (inventory.join(codes, on, "left")
            .select("id", "item_code", "description_1", "category"))


def sales_lines(src: Sources, lookup_key: str = "category_code", product_column: str = "item_id",
                line_columns: tuple[str, ...] = (), sale_columns: tuple[str, ...] = ()) -> DataFrame:
    """The job's source query: six named columns per sale line.

    ``product_column`` picks the product key of the line (the typed item code
    by default, or ``inventory_id`` for the stock-row form).  ``line_columns``
    and ``sale_columns`` name further columns to keep of the line and its sale.
    """
    orders = (src.sales_master.select(F.col("id").alias("_sale_id"), F.col("sale_number").alias("OrderID"),
                                      F.col("customer_id").alias("_contact_id"), *sale_columns)
              .join(src.contacts_master.select(F.col("id").alias("_contact_id"),
                                               F.col("customerID").alias("CustomerID")),
                    "_contact_id", "inner"))
    stock = item_categories(src.inventory_master, src.lookup_master, lookup_key).select(
        F.col("id").alias("_stock_id"), F.col("category").alias("CategoryID"),
        F.col("description_1").alias("ProductDesc"))
    kept = [c for c in line_columns if c != "id"]
    needed = list(dict.fromkeys(["sales_master_id", "inventory_id", "quantity", product_column, *kept]))
    keyed = src.sale_details.where(F.col("sales_master_id").isNotNull()).repartition("sales_master_id")
    lines = distinct_lines(keyed, needed).select(
        "sales_master_id", "inventory_id", F.col("quantity").alias("QtyOrdered"),
        F.col(product_column).alias("ProductID"), *line_columns)
    joined = (lines.join(orders, lines["sales_master_id"] == orders["_sale_id"], "inner")
              .join(stock, lines["inventory_id"] == stock["_stock_id"], "inner"))
    return joined.select(*LINE_COLUMNS, *line_columns, *sale_columns)


def exclude_categories(lines: DataFrame, categories=("DELIVERY",)) -> DataFrame:
    """Drop lines whose category is exactly one of ``categories``; null categories stay."""
    categories = list(categories)
    if not categories:
        return lines
    return lines.where(F.col("CategoryID").isNull() | ~F.col("CategoryID").isin(categories))


def count_purchases(lines: DataFrame) -> DataFrame:
    """Purchases: number of lines per (customer, product, category, order).

    Rows with any null key are dropped first.  The ordered quantity is not
    used: a line counts 1 whatever its units.
    """
    return (lines.na.drop(subset=list(PURCHASE_KEYS))
            .groupBy(*PURCHASE_KEYS)
            .agg(F.count(F.lit(1)).alias("Quantity")))


def purchase_lines(src: Sources, params: RuleParams = RuleParams(), product_column: str = "item_id",
                   line_columns: tuple[str, ...] = (), sale_columns: tuple[str, ...] = ()) -> DataFrame:
    """Sale lines that count as purchases: delivery excluded, rows with a null key dropped."""
    lines = exclude_categories(sales_lines(src, params.lookup_key, product_column, line_columns, sale_columns),
                               params.excluded_categories)
    return lines.na.drop(subset=list(PURCHASE_KEYS))


def purchases(src: Sources, params: RuleParams = RuleParams(), product_column: str = "item_id") -> DataFrame:
    """Sale lines -> delivery exclusion -> purchases."""
    lines = sales_lines(src, params.lookup_key, product_column)
    return count_purchases(exclude_categories(lines, params.excluded_categories))


def holdout_flag(customer, excluded: tuple[int, int] = (0, 199)):
    """True for customers in the holdout: customer numbers outside ``excluded``.

    Numbers compare as integers.  A customer id of string type never equals
    an integer, so nobody is excluded for such ids.
    """
    low, high = excluded
    return F.coalesce(~customer.between(low, high), F.lit(True))


def holdout_purchases(purchases_df: DataFrame, excluded: tuple[int, int] = (0, 199)) -> DataFrame:
    """Purchases of the holdout customers (a subset of the training data, possibly empty)."""
    if dict(purchases_df.dtypes)["CustomerID"] == "string":
        return purchases_df
    return purchases_df.where(holdout_flag(F.col("CustomerID"), excluded))
