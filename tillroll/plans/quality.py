"""Key, rule and type checks over the retail tables, each returning offending rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.integrity import (
    decimal_overflow,
    missing_values,
    orphans,
    outside_values,
    repeated_keys,
    shared_values,
    too_long,
)
from tillroll.plans.retail import ORDER_STATUSES, PAYMENT_METHODS
from tillroll.sources.tables import Tables


def check_primary_key_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order-line keys (order_id, line_no) that are null or stored more than once."""
    t = Tables(spark, root)
    return repeated_keys(t.order_lines, ["order_id", "line_no"])


def check_unique_email(spark: SparkSession, root: str) -> DataFrame:
    """Email addresses (trimmed, lower-cased) held by more than one customer."""
    t = Tables(spark, root)
    return shared_values(
        t.customers, "customer_id", F.lower(F.trim(F.col("email"))), "email_key"
    ).withColumnRenamed("n_owners", "n_customers")


def check_not_null_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers missing a first name, last name or email (blank text is present)."""
    t = Tables(spark, root)
    return missing_values(t.customers, "customer_id", ["first_name", "last_name", "email"])


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Orphans: line order ids missing from the order feed, order customer ids missing
    from customers.  Null child keys are not orphans."""
    t = Tables(spark, root)
    lines = orphans(t.order_lines, "order_id", t.shop_orders, "order_id").select(
        F.lit("order_lines.order_id").alias("relation"), "key_value", "n_rows"
    )
    orders = orphans(t.shop_orders, "customer_id", t.customers, "customer_id").select(
        F.lit("shop_orders.customer_id").alias("relation"), "key_value", "n_rows"
    )
    return lines.unionByName(orders)


def invalid_line_quantities(spark: SparkSession, root: str) -> DataFrame:
    """Lines with a quantity below one and stock rows with a negative count."""
    t = Tables(spark, root)
    lines = (
        t.order_lines.filter(F.col("quantity") < 1)
        .select(
            F.lit("line_quantity_positive").alias("rule"),
            F.col("order_id").cast("long").alias("id_1"),
            F.col("line_no").cast("long").alias("id_2"),
            F.col("quantity").alias("value"),
        )
        .distinct()
    )
    stock = t.stock_levels.filter(F.col("quantity") < 0).select(
        F.lit("stock_not_negative").alias("rule"),
        F.col("store_id").cast("long").alias("id_1"),
        F.col("product_id").cast("long").alias("id_2"),
        F.col("quantity").alias("value"),
    )
    return lines.unionByName(stock)


def check_enum_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order rows whose status or payment method is outside the allowed values.

    Rows are filtered first; only the offending rows are de-duplicated.
    """
    t = Tables(spark, root)
    orders = t.shop_orders
    out = []
    for column, allowed in (("status", ORDER_STATUSES), ("payment_method", PAYMENT_METHODS)):
        out.append(
            outside_values(orders, column, allowed).select(
                "order_id", "updated_at", F.lit(column).alias("column_name"), F.col(column).alias("value")
            )
        )
    return out[0].unionByName(out[1]).distinct()


# Declared widths of the source schema: person names hold 50 characters,
# product names 100, and catalogue prices fit DECIMAL(6,2).
NAME_WIDTH = 50
PRODUCT_NAME_WIDTH = 100
PRICE_PRECISION, PRICE_SCALE = 6, 2


def check_type_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Text longer than its declared width and prices that overflow their decimal size.

    Rows are filtered first; only the offending rows are de-duplicated.
    """
    t = Tables(spark, root)
    customers = t.customers
    products = t.products
    parts = []
    for column in ("first_name", "last_name"):
        parts.append(
            too_long(customers, column, NAME_WIDTH).select(
                F.lit("customers").alias("table_name"),
                F.col("customer_id").alias("row_key"),
                F.lit(column).alias("column_name"),
                F.char_length(column).cast("long").alias("measure"),
            )
        )
    parts.append(
        too_long(products, "product_name", PRODUCT_NAME_WIDTH).select(
            F.lit("products").alias("table_name"),
            F.col("product_id").alias("row_key"),
            F.lit("product_name").alias("column_name"),
            F.char_length("product_name").cast("long").alias("measure"),
        )
    )
    parts.append(
        decimal_overflow(products, "list_price", PRICE_PRECISION, PRICE_SCALE).select(
            F.lit("products").alias("table_name"),
            F.col("product_id").alias("row_key"),
            F.lit("list_price").alias("column_name"),
            F.floor("list_price").cast("long").alias("measure"),
        )
    )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result.distinct()
