"""Monthly books: both sales channels in one table, and revenue as booked against as known now."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_day_first
from tillroll.plans.extract import exact_sum, extract_lines
from tillroll.plans.retail import catalogue, current_orders, lines_of, paid_orders, sold_lines
from tillroll.sources.tables import Tables


def _month(day: Column) -> Column:
    return F.to_date(F.date_trunc("month", day))


def _line_value() -> Column:
    return F.col("quantity") * F.col("list_price") * (1 - F.col("discount"))


def channel_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units and sales after discount per channel, month and category.

    Extract lines without a valid date stay, under a null month, so each channel
    adds up to all of its lines."""
    t = Tables(spark, root)
    orders = paid_orders(t).select("order_id", _month(F.col("order_datetime")).alias("month"))
    in_shops = (
        lines_of(orders, t)
        .groupBy("month", "product_id")
        .agg(F.sum("quantity").alias("units"), F.sum(_line_value()).alias("sales"))
        .join(t.products.select("product_id", F.col("category_name").alias("category")), "product_id", "left")
        .groupBy("month", "category")
        .agg(F.sum("units").alias("units"), F.sum("sales").cast("double").alias("sales"))
    )
    extract = (
        extract_lines(t)
        .groupBy(_month(parse_day_first("order_date")).alias("month"), "category")
        .agg(F.sum("quantity").alias("units"), exact_sum("sales").cast("double").alias("sales"))
    )
    columns = ["channel", "month", "category", "units", "sales"]
    return (
        in_shops.withColumn("channel", F.lit("shops")).select(columns)
        .unionAll(extract.withColumn("channel", F.lit("extract")).select(columns))
    )


def revenue_bridge(spark: SparkSession, root: str) -> DataFrame:
    """From catalogue value to the revenue kept, per shop and month: changed prices, discounts and refunds.

    Lines are summed per shop, month and product before they meet the catalogue.  A product that
    the catalogue lacks counts at the price charged."""
    t = Tables(spark, root)
    orders = current_orders(t).where("status IN ('paid', 'refunded')").select(
        "order_id", "store_id", F.trunc(F.to_date("order_datetime"), "month").alias("month"), "status"
    )
    charged = F.col("quantity") * F.col("list_price")
    net = charged * (1 - F.col("discount"))
    sold = lines_of(orders, t).groupBy("store_id", "month", "product_id").agg(
        F.sum("quantity").alias("units"), F.sum(charged).alias("charged"), F.sum(net).alias("net"),
        F.coalesce(F.sum(F.when(F.col("status") == "refunded", net)), F.lit(0)).alias("refunded"),
    )
    value = F.coalesce(F.col("units") * F.col("unit_price"), F.col("charged"))
    totals = sold.join(catalogue(t).select("product_id", "unit_price"), "product_id", "left").groupBy("store_id", "month").agg(
        *[F.sum(c).cast("decimal(38,4)").alias(n) for n, c in
          (("catalogue_value", value), ("charged", F.col("charged")), ("net", F.col("net")), ("refunded", F.col("refunded")))]
    )
    amounts = {
        "catalogue_value": F.col("catalogue_value"), "price_changes": F.col("charged") - F.col("catalogue_value"),
        "discounts": F.col("net") - F.col("charged"), "refunds": -F.col("refunded"), "net_revenue": F.col("net") - F.col("refunded"),
    }
    return totals.select("store_id", "month", *[c.cast("decimal(38,4)").alias(n) for n, c in amounts.items()])


def revenue_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per shop and month as known when the month ended, as known now, and the change.

    The booked sum uses the order versions and lines written before the next month began."""
    t = Tables(spark, root)
    newest_first = Window.partitionBy("order_id").orderBy(F.col("updated_at").desc())
    versions = t.shop_orders.select(
        "order_id", "status", "updated_at",
        F.first("store_id").over(newest_first).alias("store_id"),
        _month(F.first("order_datetime").over(newest_first)).alias("month"),
    )
    in_time = F.col("updated_at") < F.add_months("month", 1).cast("timestamp_ntz")
    orders = versions.groupBy("order_id", "store_id", "month").agg(
        F.max_by("status", "updated_at").alias("status"),
        F.max_by(F.when(in_time, F.col("status")), F.when(in_time, F.col("updated_at"))).alias("booked_status"),
    )
    lines = sold_lines(t).select("order_id", "loaded_at", _line_value().alias("value"))
    loaded_in_time = F.col("loaded_at") < F.add_months("month", 1).cast("timestamp_ntz")

    def total(counts: Column) -> Column:
        return F.coalesce(F.sum(F.when(counts, F.col("value"))), F.lit(0)).cast("decimal(38,4)")

    return (
        orders.join(lines, "order_id", "left")
        .groupBy("store_id", "month")
        .agg(
            total((F.col("booked_status") == "paid") & loaded_in_time).alias("booked_revenue"),
            total(F.col("status") == "paid").alias("current_revenue"),
        )
        .withColumn("change", (F.col("current_revenue") - F.col("booked_revenue")).cast("decimal(38,4)"))
    )
