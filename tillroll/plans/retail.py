"""Shared inputs of the order analyses.

* current orders: the order feed holds one row per version of an order; the
  row with the latest ``updated_at`` is the order's current state.
* sold lines: order lines with quantity of at least one, each line once
  (rows equal in order_id and line_no are redelivered copies).
* customers: one row per customer_id (repeated rows are copies).

No join here carries a broadcast hint: Spark broadcasts a side only when its
estimated size is under ``spark.sql.autoBroadcastJoinThreshold``, and
adaptive execution re-checks that against the measured size at run time.
The shop list is small, so it is broadcast in practice; products and
customers are broadcast only while they stay small, and otherwise use a
sort-merge join whose hot keys adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import full_name
from tillroll.operators.versions import latest_version
from tillroll.sources.tables import Tables

ORDER_STATUSES = ("paid", "refunded", "void")
PAYMENT_METHODS = ("cash", "card", "app")


def current_orders(t: Tables) -> DataFrame:
    return latest_version(t.shop_orders, ["order_id"], "updated_at")


def paid_orders(t: Tables) -> DataFrame:
    return current_orders(t).filter(F.col("status") == "paid")


def customers_once(t: Tables) -> DataFrame:
    return t.customers.dropDuplicates(["customer_id"])


def customer_names(t: Tables) -> DataFrame:
    """``customer_id`` and full name, once each.

    Copies are removed on both columns, not on the id alone: rows grouped by the join
    key would keep adaptive execution from splitting a hot customer in a later join."""
    return t.customers.select("customer_id", full_name().alias("customer_name")).distinct()


def shops(t: Tables) -> DataFrame:
    return t.shops


def sold_lines(t: Tables) -> DataFrame:
    """Distinct order lines with quantity >= 1 (not yet matched to orders).

    Copies are removed first, with Spark's map-side partial aggregation, so
    even a line redelivered many times is collapsed before any shuffle; the
    joins that follow then move each line once and stay open to adaptive
    skew splitting on a busy order.
    """
    return t.order_lines.filter(F.col("quantity") >= 1).dropDuplicates(["order_id", "line_no"])


def lines_in_feed(t: Tables) -> DataFrame:
    """Distinct sold lines whose order_id occurs in the order feed (any status or version)."""
    return sold_lines(t).join(t.shop_orders.select("order_id"), "order_id", "left_semi")


def lines_of(orders: DataFrame, t: Tables) -> DataFrame:
    """Distinct sold lines of the given orders, carrying the order's columns."""
    return sold_lines(t).join(orders, "order_id")


def catalogue(t: Tables) -> DataFrame:
    return t.products.select(
        "product_id", "product_name", "category_name", F.col("list_price").alias("unit_price")
    )


def existing_customer_orders(orders: DataFrame, t: Tables) -> DataFrame:
    """Orders whose customer_id matches a customer (guests and orphans drop out)."""
    return orders.join(t.customers.select("customer_id"), "customer_id", "left_semi")


def money(col) -> F.Column:
    return col.cast("decimal(38,2)")
