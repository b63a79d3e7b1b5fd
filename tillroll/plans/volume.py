"""Order volume: units per order and product, daily and hourly counts, payment mixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.ranking import ties_at_max
from tillroll.plans.retail import current_orders, lines_in_feed, lines_of, paid_orders, sold_lines
from tillroll.sources.files import write_parquet
from tillroll.sources.storage import new_run_dir
from tillroll.sources.tables import Tables


def order_status_units(spark: SparkSession, root: str) -> DataFrame:
    """Every current order with its status and units; null units for orders without lines."""
    t = Tables(spark, root)
    units = sold_lines(t).groupBy("order_id").agg(F.sum("quantity").alias("total_items"))
    return current_orders(t).select("order_id", "status").join(units, "order_id", "left")


def units_per_order(spark: SparkSession, root: str) -> DataFrame:
    """Units per order id that has sold lines, whether or not the order exists."""
    t = Tables(spark, root)
    return sold_lines(t).groupBy("order_id").agg(F.sum("quantity").alias("total_items"))


def _paid_order_units(t: Tables) -> DataFrame:
    return (
        lines_of(paid_orders(t).select("order_id"), t)
        .groupBy("order_id")
        .agg(F.sum("quantity").alias("total_items"))
    )


def units_per_paid_order(spark: SparkSession, root: str) -> DataFrame:
    """Units per paid order that has sold lines."""
    return _paid_order_units(Tables(spark, root))


def orders_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Current orders of any status per calendar day."""
    t = Tables(spark, root)
    # current orders hold one row per order_id, so a row count is a distinct count
    return current_orders(t).groupBy(F.to_date("order_datetime").alias("order_date")).agg(
        F.count("*").alias("orders_count")
    )


def avg_basket_size(spark: SparkSession, root: str) -> DataFrame:
    """Mean units per paid order with lines; null when there is none."""
    t = Tables(spark, root)
    return _paid_order_units(t).agg(F.avg("total_items").cast("double").alias("avg_items"))


def units_per_product(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per product over orders of any status, highest first."""
    t = Tables(spark, root)
    return (
        lines_in_feed(t)
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("total_units"))
        .orderBy(F.col("total_units").desc(), "product_id")
    )


def paid_units_per_product(spark: SparkSession, root: str) -> DataFrame:
    """Paid units per product; zero for products sold only in unpaid orders."""
    t = Tables(spark, root)
    lines = lines_of(current_orders(t).select("order_id", "status"), t)
    return lines.groupBy("product_id").agg(
        F.sum(F.when(F.col("status") == "paid", F.col("quantity")).otherwise(0))
        .cast("long")
        .alias("total_units_paid")
    )


def _paying_customers(t: Tables) -> DataFrame:
    return paid_orders(t).filter(F.col("customer_id").isNotNull())


def store_unique_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct paying customers per shop (guests not counted).

    Distinct (shop, customer) pairs are formed first, which partial
    aggregation reduces on the map side; a hot customer is one pair per shop.
    """
    t = Tables(spark, root)
    pairs = _paying_customers(t).select("store_id", "customer_id").distinct()
    return pairs.groupBy("store_id").agg(F.count("*").alias("unique_customers"))


def store_unique_buyers_approx(
    spark: SparkSession, root: str, relative_sd: float = 0.01
) -> DataFrame:
    """Approximate distinct paying customers per shop (HyperLogLog++, ~1% error).

    One aggregation pass with fixed-size sketches per shop and no shuffle of
    customer ids, for dashboards over the whole order feed.
    """
    t = Tables(spark, root)
    return (
        _paying_customers(t)
        .groupBy("store_id")
        .agg(F.approx_count_distinct("customer_id", relative_sd).alias("unique_customers_approx"))
    )


# Counts of up to this many buyers are exact, greater ones are off by less than 1 % in two thirds of cases.
REACH_SKETCH_BITS = 14


def buyers_by_day(orders: DataFrame) -> DataFrame:
    """One small sketch of the buyers per shop and day; guests are left out."""
    known = orders.where("customer_id IS NOT NULL").groupBy("store_id", F.to_date("order_datetime").alias("day"))
    return known.agg(F.theta_sketch_agg("customer_id", REACH_SKETCH_BITS).alias("buyers"))


def reach_by_period(days: DataFrame, period: Column) -> DataFrame:
    """Distinct and new buyers per shop and ``period`` (an expression over ``day``), from stored daily sketches.

    A buyer is new in the first period with an order at that shop."""
    before = Window.partitionBy("store_id").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    periods = days.groupBy("store_id", period.alias("period")).agg(F.theta_union_agg("buyers", REACH_SKETCH_BITS).alias("buyers"))
    seen = periods.withColumn("earlier", F.theta_union_agg("buyers", REACH_SKETCH_BITS).over(before))
    first = F.min("period").over(Window.partitionBy("store_id")) == F.col("period")
    new = F.when(first, F.col("buyers")).otherwise(F.theta_difference("buyers", "earlier"))
    return seen.select(
        "store_id", "period", F.theta_sketch_estimate("buyers").alias("buyers"), F.theta_sketch_estimate(new).alias("new_buyers")
    )


def store_buyer_reach(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Distinct and new paying customers per shop and month, read from daily summaries stored in ``target``."""
    stored = f"{target or new_run_dir(spark, 'store_buyer_reach')}/buyers_by_day"
    write_parquet(buyers_by_day(paid_orders(Tables(spark, root))), stored)
    months = reach_by_period(spark.read.parquet(stored), F.trunc("day", "month"))
    return months.withColumnRenamed("period", "month")


def busiest_weekday(spark: SparkSession, root: str) -> DataFrame:
    """The weekday (full English name) with the most paid orders; ties kept."""
    t = Tables(spark, root)
    counts = (
        paid_orders(t)
        .groupBy(F.date_format("order_datetime", "EEEE").alias("day_name"))
        .agg(F.count("*").alias("orders_count"))
    )
    return ties_at_max(counts, "orders_count")


def high_volume_days(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Calendar days with more than n current orders."""
    return orders_per_day(spark, root).filter(F.col("orders_count") > n)


def store_payment_counts(spark: SparkSession, root: str) -> DataFrame:
    """Paid orders per (shop, payment method) pair that occurs; zero counts kept."""
    t = Tables(spark, root)
    return current_orders(t).groupBy("store_id", "payment_method").agg(
        F.count_if(F.col("status") == "paid").alias("paid_orders_count")
    )


def payment_method_pct(spark: SparkSession, root: str, method: str = "app") -> DataFrame:
    """Percent (0-100) of paid orders that used ``method``; null without paid orders."""
    t = Tables(spark, root)
    return paid_orders(t).agg(
        F.try_divide(
            F.count_if(F.col("payment_method") == method).cast("double") * 100,
            F.count("*").cast("double"),
        ).alias("pct_paid_orders")
    )


def orders_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Paid orders per hour of the day, busiest first."""
    t = Tables(spark, root)
    return (
        paid_orders(t)
        .groupBy(F.hour("order_datetime").alias("hour_of_day"))
        .agg(F.count("*").alias("orders_count"))
        .orderBy(F.col("orders_count").desc(), "hour_of_day")
    )
