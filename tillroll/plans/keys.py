"""Surrogate keys, fetch-and-clean, and walking the staff reporting tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.hierarchy import chain_tops
from tillroll.operators.ranking import consecutive_ids
from tillroll.plans.extract import extract_lines
from tillroll.plans.retail import current_orders, customers_once
from tillroll.sources.tables import Tables

MISSING_LABEL = "Unknown"


def key_assign_customers(spark: SparkSession, root: str) -> DataFrame:
    """Number customers 1..n by creation time, ties by id, as an auto-increment load would."""
    t = Tables(spark, root)
    customers = customers_once(t).select("customer_id", "created_at")
    numbered = consecutive_ids(customers, ["created_at", "customer_id"], "surrogate_id")
    return numbered.select("customer_id", "surrogate_id")


def surrogate_keys(df: DataFrame, natural: str, key: str) -> DataFrame:
    """Distinct values of ``natural`` numbered 1, 2, ... in ascending binary text order."""
    values = df.select(natural).filter(F.col(natural).isNotNull()).distinct()
    return consecutive_ids(values, [natural], key)


def extract_key_resolve(spark: SparkSession, root: str) -> DataFrame:
    """Extract rows with integer surrogate keys for their customer and product refs."""
    t = Tables(spark, root)
    rows = extract_lines(t).select("row_id", "customer_ref", "product_ref")
    customers = surrogate_keys(rows, "customer_ref", "customer_key")
    products = surrogate_keys(rows, "product_ref", "product_key")
    return (
        rows.join(customers, "customer_ref", "left")
        .join(products, "product_ref", "left")
        .select("row_id", "customer_key", "product_key")
    )


def _present(col: str):
    c = F.col(col)
    return F.coalesce(F.when(c != "NULL", c), F.lit(MISSING_LABEL))


def order_fetch_clean(spark: SparkSession, root: str) -> DataFrame:
    """Current orders with their customer: trimmed names, missing places as 'Unknown', a date."""
    t = Tables(spark, root)
    # distinct on all columns, not on the join key alone, leaves a hot customer's orders splittable
    customers = t.customers.select(
        "customer_id",
        F.trim("first_name").alias("first_name"),
        F.trim("last_name").alias("last_name"),
        _present("city").alias("city"),
        _present("state").alias("state"),
    ).distinct()
    return (
        current_orders(t)
        .select("order_id", "customer_id", "order_datetime", "status")
        .join(customers, "customer_id")
        .select(
            "order_id",
            "customer_id",
            "first_name",
            "last_name",
            "city",
            "state",
            F.to_date("order_datetime").alias("order_date"),
            "status",
        )
    )


def staff_reporting_chain(spark: SparkSession, root: str) -> DataFrame:
    """For each staff member, the top of their manager chain and how many levels up it is."""
    t = Tables(spark, root)
    tops = chain_tops(t.staff.select("staff_id", "manager_id"), "staff_id", "manager_id")
    return tops.select(
        "staff_id", F.col("top").cast("int").alias("top_id"), F.col("depth").cast("int").alias("depth")
    )
