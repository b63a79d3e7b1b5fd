"""Stock planning: what to reorder, what sells together, what will sell next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.plans.reports import stock_cover_days
from tillroll.plans.retail import lines_of, paid_orders, shops
from tillroll.sources.tables import Tables, table_path

LEAD_TIMES = "product_id BIGINT, supplier_name STRING, lead_days INT"
HISTORY_WEEKS = 8
FORECAST_WEEKS = 4


def stock_reorder_list(spark: SparkSession, root: str, days: int = 28) -> DataFrame:
    """Stock rows that run out before a supplier could deliver, at the paid sales rate of the last ``days`` days.

    Stock without sales in that time and products without a lead time don't appear."""
    t = Tables(spark, root)
    lead_times = spark.read.schema(LEAD_TIMES).parquet(table_path(root, "lead_times"))
    # cover_days < lead_days, in whole numbers
    too_late = F.col("on_hand").cast("long") * days < F.col("lead_days") * F.col("units_recent")
    return (
        stock_cover_days(spark, root, days)
        .where("units_recent > 0")
        .join(lead_times, "product_id")
        .where(too_late)
        .join(shops(t).select("store_id", "store_name"), "store_id", "left")
        .join(t.products.select("product_id", "product_name"), "product_id", "left")
        .select(
            "store_id", "product_id", "store_name", "product_name", "supplier_name", "on_hand",
            F.col("units_recent").alias("units_28d" if days == 28 else f"units_{days}d"), "cover_days", "lead_days",
        )
    )


def stock_transfer_plan(spark: SparkSession, root: str, days: int = 28) -> DataFrame:
    """Which shop sends how many units of a product to which other shop, by recent paid sales.

    What a shop has above its sales of the last ``days`` days is a surplus, what it lacks a shortage.
    Both are laid end to end, largest first.  Cutting the two rows at every boundary gives pieces
    with one sender and one receiver each, so shops are never paired one by one."""
    balance = F.greatest(F.col("on_hand"), F.lit(0)).cast("long") - F.col("units_recent")
    stock = stock_cover_days(spark, root, days).select("product_id", "store_id", balance.alias("balance")).where("balance <> 0")
    side = Window.partitionBy("product_id", F.col("balance") > 0).orderBy(F.abs("balance").desc(), "store_id")
    ends = stock.withColumn("end", F.sum(F.abs("balance")).over(side.rowsBetween(Window.unboundedPreceding, 0)))
    along = Window.partitionBy("product_id").orderBy("end", "balance")
    onwards = along.rowsBetween(0, Window.unboundedFollowing)

    def at_piece(condition: str) -> Column:
        return F.first(F.when(F.expr(condition), F.col("store_id")), ignorenulls=True).over(onwards)

    pieces = ends.select(
        "product_id", at_piece("balance > 0").alias("from_store_id"), at_piece("balance < 0").alias("to_store_id"),
        (F.col("end") - F.coalesce(F.lag("end").over(along), F.lit(0))).alias("units"),
    )
    return pieces.where("units > 0 AND from_store_id IS NOT NULL AND to_store_id IS NOT NULL")


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that share paid orders, with their lift: how many times more often than by chance."""
    t = Tables(spark, root)
    # A few bytes of lines grow into many pairs, so each order stays in one of a set number of
    # partitions, which adaptive execution doesn't merge by their size before the pairs are made.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    baskets = (
        t.order_lines.where("quantity >= 1")
        .select("order_id", "product_id")
        .repartition(partitions, "order_id")
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set("product_id")).alias("products"))
        .join(paid_orders(t).select("order_id"), "order_id")
    )
    number = baskets.agg(F.count("*").alias("_baskets"))
    orders = baskets.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(F.count("*").alias("orders"))
    later = F.slice("products", F.col("place") + 2, F.size("products"))
    together = (
        baskets.select("products", F.posexplode("products").alias("place", "product_a"))
        .select("product_a", F.explode(later).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("orders_together"))
    )
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return (
        together.join(orders.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
        .join(orders.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
        .crossJoin(F.broadcast(number))
        .select(
            "product_a", "product_b", "orders_together", "orders_a", "orders_b",
            (F.col("orders_together").cast("double") * F.col("_baskets") / chance).alias("lift"),
        )
    )


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Weekly paid units per shop and category: the last four whole weeks as a test, and the four weeks after them.

    A week's forecast is the mean of the eight whole weeks before its block of four, so the
    test weeks are forecast from earlier orders alone.  Pairs without sales before
    the test weeks are left out."""
    t = Tables(spark, root)
    paid = paid_orders(t).select("order_id", "store_id", F.to_date("order_datetime").alias("day"))
    # the Monday after the last week that ended by the latest paid order
    ahead = paid.agg(F.to_date(F.date_trunc("week", F.date_add(F.max("day"), 1))).alias("ahead"))
    week = F.to_date(F.date_trunc("week", "day"))
    sold = lines_of(paid, t).groupBy("store_id", "product_id", week.alias("week")).agg(F.sum("quantity").alias("units"))
    # weeks before the forecast ones: 1 is the last whole week
    ago = F.floor(F.datediff("ahead", "week") / 7)
    dated = (
        sold.join(t.products.select("product_id", "category_name"), "product_id")
        .crossJoin(F.broadcast(ahead))
        .withColumn("ago", ago)
    )

    def units(first: int, last: int):
        return F.coalesce(F.sum(F.when(F.col("ago").between(first, last), F.col("units"))), F.lit(0))

    pairs = dated.groupBy("store_id", "category_name", "ahead").agg(
        F.max("ago").alias("oldest"),
        units(1, HISTORY_WEEKS).alias("recent"),
        units(FORECAST_WEEKS + 1, FORECAST_WEEKS + HISTORY_WEEKS).alias("earlier"),
        *[units(n, n).alias(f"week_{n}") for n in range(1, FORECAST_WEEKS + 1)],
    )

    def row(ago: int, actual, history: str):
        return F.struct(
            F.date_sub("ahead", 7 * ago).alias("week_start"),
            actual.cast("long").alias("actual_units"),
            (F.col(history) / float(HISTORY_WEEKS)).alias("forecast_units"),
        )

    tests = [row(n, F.col(f"week_{n}"), "earlier") for n in range(FORECAST_WEEKS, 0, -1)]
    coming = [row(-n, F.lit(None), "recent") for n in range(FORECAST_WEEKS)]
    return pairs.where(F.col("oldest") > FORECAST_WEEKS).select(
        "store_id", "category_name", F.inline(F.array(*tests, *coming))
    )
