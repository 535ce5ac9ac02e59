"""Declared schemas of the source tables and of the published rules."""

from pyspark.sql import types as T

SALE_DETAILS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("sales_master_id", T.LongType()),
    T.StructField("inventory_id", T.LongType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("created_at", T.TimestampType()),
])

SALES_MASTER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("sale_number", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("sale_date", T.TimestampType()),
    T.StructField("status", T.StringType()),
])

CONTACTS_MASTER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("customerID", T.LongType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("contact_type", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

INVENTORY_MASTER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("item_code", T.StringType()),
    T.StructField("category_code_id", T.LongType()),
    T.StructField("description_1", T.StringType()),
    T.StructField("unit_cost", T.DoubleType()),
    T.StructField("created_at", T.TimestampType()),
])

LOOKUP_MASTER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("lookup_key", T.StringType()),
    T.StructField("lookup_value", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
])

PUBLISHED_RULES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("if_bought", T.StringType()),
    T.StructField("then_also", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("updated_at", T.StringType()),
])

#: Two-column form of the rules table written by the append job.
APPEND_RULES = T.StructType([
    T.StructField("if_bought", T.StringType()),
    T.StructField("then_also", T.StringType()),
])

PURCHASES = T.StructType([
    T.StructField("CustomerID", T.LongType()),
    T.StructField("ProductID", T.StringType()),
    T.StructField("CategoryID", T.StringType()),
    T.StructField("OrderID", T.StringType()),
    T.StructField("Quantity", T.LongType()),
])

RETURN_LINKS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("return_line_id", T.LongType()),
    T.StructField("sale_line_id", T.LongType()),
])

CONTACT_MERGES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("old_contact_id", T.LongType()),
    T.StructField("surviving_contact_id", T.LongType()),
    T.StructField("merged_at", T.TimestampType()),
])

SOURCE_SCHEMAS = {
    "sale_details": SALE_DETAILS,
    "sales_master": SALES_MASTER,
    "contacts_master": CONTACTS_MASTER,
    "inventory_master": INVENTORY_MASTER,
    "lookup_master": LOOKUP_MASTER,
    "published_rules": PUBLISHED_RULES,
    "return_links": RETURN_LINKS,
    "contact_merges": CONTACT_MERGES,
}
