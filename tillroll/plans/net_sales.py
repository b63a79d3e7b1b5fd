"""Discounted sales at the prices actually charged, over orders of any status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import full_name
from tillroll.operators.ranking import ties_at_max, top_k
from tillroll.plans.retail import current_orders, customer_names, lines_in_feed, lines_of, shops
from tillroll.sources.tables import Tables


def _net(col_q="quantity", col_p="list_price", col_d="discount") -> F.Column:
    return F.col(col_q) * F.col(col_p) * (F.lit(1) - F.col(col_d))


def store_net_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue after discount per shop: quantity x charged price x (1 - discount)."""
    t = Tables(spark, root)
    lines = lines_of(current_orders(t).select("order_id", "store_id"), t)
    return (
        lines.groupBy("store_id")
        .agg(F.sum(_net()).cast("decimal(38,4)").alias("total_revenue"))
        .join(shops(t).select("store_id", "store_name"), "store_id")
        .select("store_id", "store_name", "total_revenue")
    )


def top_customers_net_spend(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k customers who spent most after discount, ties by customer id."""
    t = Tables(spark, root)
    lines = lines_of(current_orders(t).select("order_id", "customer_id"), t)
    spend = lines.groupBy("customer_id").agg(F.sum(_net()).cast("decimal(38,4)").alias("spending"))
    named = spend.join(
        customer_names(t), "customer_id"
    ).select("customer_id", "customer_name", "spending")
    return top_k(named, [F.col("spending").desc(), F.col("customer_id")], k)


def category_best_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Per category the product name with most units; same-name products pooled, ties kept."""
    t = Tables(spark, root)
    per_product = lines_in_feed(t).groupBy("product_id").agg(F.sum("quantity").alias("units"))
    per_name = (
        per_product.join(t.products.select("product_id", "category_name", "product_name"), "product_id")
        .groupBy("category_name", "product_name")
        .agg(F.sum("units").alias("total_units"))
    )
    return ties_at_max(per_name, "total_units", ["category_name"]).select(
        "category_name", "product_name", F.col("total_units").cast("long").alias("total_units")
    )


def staff_order_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current orders handled per staff member; staff without orders omitted."""
    t = Tables(spark, root)
    counts = current_orders(t).groupBy("staff_id").agg(F.count("*").alias("total_orders"))
    return counts.join(t.staff, "staff_id").select(
        "staff_id", full_name(trim=False).alias("staff_name"), "total_orders"
    )


def order_units_and_lines(spark: SparkSession, root: str) -> DataFrame:
    """Units and number of sold lines per order present in the feed."""
    t = Tables(spark, root)
    return lines_in_feed(t).groupBy("order_id").agg(
        F.sum("quantity").alias("total_units"), F.count("*").alias("line_count")
    )
