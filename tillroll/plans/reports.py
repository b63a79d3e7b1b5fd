"""Joined reports and membership questions over orders, lines, products and stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import equals_ignore_case, full_name
from tillroll.operators.ranking import first_per_group, ties_at_max
from tillroll.operators.relational import not_in
from tillroll.plans.retail import (
    catalogue,
    current_orders,
    customer_names,
    customers_once,
    lines_of,
    money,
    paid_orders,
    lines_in_feed,
    shops,
    sold_lines,
)
from tillroll.sources.tables import Tables


def order_line_detail(spark: SparkSession, root: str) -> DataFrame:
    """Priced lines of current orders of any status; orders without lines kept.

    Names and prices are looked up with left joins, null when unmatched.
    """
    t = Tables(spark, root)
    orders = (
        current_orders(t)
        .select("order_id", "order_datetime", "store_id")
        .join(shops(t).select("store_id", "store_name"), "store_id", "left")
    )
    lines = sold_lines(t).select("order_id", "line_no", "product_id", "quantity")
    return (
        orders.join(lines, "order_id", "left")
        .join(catalogue(t), "product_id", "left")
        .select(
            "order_id",
            "line_no",
            "order_datetime",
            "store_name",
            "product_name",
            "quantity",
            money(F.col("quantity") * F.col("unit_price")).alias("line_total"),
        )
        .orderBy("order_datetime", "order_id", "line_no")
    )


def _paid_order_totals(t: Tables, orders: DataFrame) -> DataFrame:
    """Per order: sum of quantity x catalogue price over its sold lines with known products."""
    return (
        lines_of(orders.select("order_id"), t)
        .join(catalogue(t).select("product_id", "unit_price"), "product_id")
        .groupBy("order_id")
        .agg(money(F.sum(F.col("quantity") * F.col("unit_price"))).alias("order_total"))
    )


def customer_order_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per paid order with lines: customer, shop, time and order total.

    Totals are summed per order before the customer and shop names are
    joined, so those joins see orders rather than lines.
    """
    t = Tables(spark, root)
    orders = paid_orders(t).select("order_id", "customer_id", "store_id", "order_datetime")
    totals = _paid_order_totals(t, orders)
    customers = customer_names(t)
    return (
        orders.join(totals, "order_id")
        .join(customers, "customer_id")
        .join(shops(t).select("store_id", "store_name"), "store_id")
        .select(
            "order_id", "customer_id", "customer_name", "store_name", "order_datetime", "order_total"
        )
        .orderBy("customer_id", "order_datetime", "order_id")
    )


def customers_without_orders(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose id is on no order row of any status or version."""
    t = Tables(spark, root)
    buyers = t.shop_orders.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    return (
        customers_once(t)
        .join(buyers, "customer_id", "left_anti")
        .select("customer_id", "first_name", "last_name", "city", "state")
    )


def _paid_store_product(t: Tables) -> DataFrame:
    """Paid units and catalogue revenue per (shop in shops, product in products)."""
    orders = paid_orders(t).select("order_id", "store_id").join(
        shops(t).select("store_id"), "store_id", "left_semi"
    )
    units = lines_of(orders, t).groupBy("store_id", "product_id").agg(
        F.sum("quantity").alias("units")
    )
    return units.join(catalogue(t), "product_id").withColumn(
        "revenue", money(F.col("units") * F.col("unit_price"))
    )


def store_top_product_units(spark: SparkSession, root: str) -> DataFrame:
    """Each shop's single best-selling product by paid units, ties by product id."""
    t = Tables(spark, root)
    best = first_per_group(
        _paid_store_product(t), ["store_id"], [F.col("units").desc(), F.col("product_id")]
    )
    return best.join(shops(t).select("store_id", "store_name"), "store_id").select(
        "store_id", "store_name", "product_id", "product_name", F.col("units").alias("total_units")
    )


def store_top_product_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Each shop's single best product by paid catalogue revenue, ties by product id."""
    t = Tables(spark, root)
    best = first_per_group(
        _paid_store_product(t), ["store_id"], [F.col("revenue").desc(), F.col("product_id")]
    )
    return best.join(shops(t).select("store_id", "store_name"), "store_id").select(
        "store_id",
        "store_name",
        "product_id",
        "product_name",
        "category_name",
        F.col("revenue").alias("product_revenue"),
    )


def store_product_mix(spark: SparkSession, root: str) -> DataFrame:
    """Paid units and catalogue revenue by shop and product category."""
    t = Tables(spark, root)
    return (
        _paid_store_product(t)
        .join(shops(t).select("store_id", "store_name"), "store_id")
        .groupBy("store_name", "category_name")
        .agg(
            F.sum("units").alias("total_units"),
            money(F.sum("revenue")).alias("total_revenue"),
        )
    )


def low_stock(spark: SparkSession, root: str, n: int = 12) -> DataFrame:
    """Stock rows strictly below ``n`` units, with shop and product names."""
    t = Tables(spark, root)
    return (
        t.stock_levels.filter(F.col("quantity") < n)
        .join(shops(t).select("store_id", "store_name"), "store_id", "left")
        .join(t.products.select("product_id", "product_name"), "product_id", "left")
        .select("store_id", "product_id", "store_name", "product_name", F.col("quantity").alias("on_hand"))
    )


def manager_roster(spark: SparkSession, root: str, title: str = "Manager") -> DataFrame:
    """Staff whose title equals ``title`` (trimmed, case ignored), with shop and hire date."""
    t = Tables(spark, root)
    return (
        t.staff.filter(equals_ignore_case("title", title))
        .join(shops(t).select("store_id", "store_name"), "store_id", "left")
        .select(
            "staff_id",
            "store_name",
            full_name(trim=False).alias("manager_name"),
            "hire_date",
        )
    )


def _above_mean(df: DataFrame, value: str) -> DataFrame:
    """Rows whose ``value`` exceeds the mean of ``value``, compared exactly.

    x > total / n is tested as x * n > total, on a one-row aggregate
    broadcast to every partition.
    """
    stats = df.agg(F.sum(value).alias("_total"), F.count("*").alias("_n"))
    return (
        df.crossJoin(F.broadcast(stats))
        .filter(F.col(value) * F.col("_n") > F.col("_total"))
        .drop("_total", "_n")
    )


def products_above_avg_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Products whose paid revenue exceeds the mean over products that sold."""
    t = Tables(spark, root)
    units = lines_of(paid_orders(t).select("order_id"), t).groupBy("product_id").agg(
        F.sum("quantity").alias("units")
    )
    revenue = units.join(catalogue(t), "product_id").select(
        "product_id", "product_name", money(F.col("units") * F.col("unit_price")).alias("total_revenue")
    )
    return _above_mean(revenue, "total_revenue")


def customer_last_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's latest paid order time; null for customers who never paid."""
    t = Tables(spark, root)
    last = paid_orders(t).groupBy("customer_id").agg(
        F.max("order_datetime").alias("last_paid_order_date")
    )
    return customers_once(t).join(last, "customer_id", "left").select(
        "customer_id", full_name().alias("customer_name"), "last_paid_order_date"
    )


def products_above_avg_price(spark: SparkSession, root: str) -> DataFrame:
    """Products dearer than the mean catalogue price (exact comparison)."""
    t = Tables(spark, root)
    return _above_mean(t.products.select("product_id", "product_name", "list_price"), "list_price")


def category_priciest(spark: SparkSession, root: str, category: str = "Bikes") -> DataFrame:
    """The dearest products of one category, ties kept; other categories never appear."""
    t = Tables(spark, root)
    return ties_at_max(
        t.products.filter(F.col("category_name") == category).select(
            "product_id", "product_name", "list_price"
        ),
        "list_price",
    )


def category_buyers(spark: SparkSession, root: str, category: str = "Merch") -> DataFrame:
    """Customers with an order (any status) holding a line of a product in ``category``.

    Written as a chain of semi joins: membership never multiplies rows.
    """
    t = Tables(spark, root)
    products = t.products.filter(F.col("category_name") == category).select("product_id")
    orders_with = t.order_lines.join(products, "product_id", "left_semi").select("order_id")
    buyers = t.shop_orders.join(orders_with, "order_id", "left_semi").select("customer_id").distinct()
    return customers_once(t).join(buyers, "customer_id", "left_semi").select(
        "customer_id", "first_name", "last_name"
    )


def products_never_ordered(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue products on no order line (any quantity, order present or not)."""
    t = Tables(spark, root)
    sold = t.order_lines.select("product_id").distinct()
    return t.products.join(sold, "product_id", "left_anti").select(
        "product_id", "product_name", "list_price"
    )


def products_never_ordered_not_in(spark: SparkSession, root: str) -> DataFrame:
    """The same question written with NOT IN: one null product id on a line empties it."""
    t = Tables(spark, root)
    products = t.products.select("product_id", "product_name", "list_price")
    return not_in(products, "product_id", t.order_lines, "product_id")


def products_above_avg_units(spark: SparkSession, root: str) -> DataFrame:
    """Products whose units sold (any status) exceed the mean over products that sold."""
    t = Tables(spark, root)
    units = lines_in_feed(t).groupBy("product_id").agg(F.sum("quantity").alias("total_units_sold"))
    named = units.join(t.products.select("product_id", "product_name"), "product_id").select(
        "product_id", "product_name", "total_units_sold"
    )
    return _above_mean(named, "total_units_sold")


def inventory_risk(spark: SparkSession, root: str) -> DataFrame:
    """Shop-product pairs whose stock on hand is below the paid units sold there."""
    t = Tables(spark, root)
    sold = lines_of(paid_orders(t).select("order_id", "store_id"), t).groupBy(
        "store_id", "product_id"
    ).agg(F.sum("quantity").alias("total_units_sold"))
    stock = t.stock_levels.select("store_id", "product_id", F.col("quantity").alias("on_hand"))
    return (
        sold.join(stock, ["store_id", "product_id"])
        .filter(F.col("on_hand") < F.col("total_units_sold"))
        .join(shops(t).select("store_id", "store_name"), "store_id", "left")
        .join(t.products.select("product_id", "product_name"), "product_id", "left")
        .select(
            "store_id",
            "product_id",
            "store_name",
            "product_name",
            "on_hand",
            "total_units_sold",
            (F.col("total_units_sold") - F.col("on_hand")).alias("units_gap"),
        )
        .orderBy(F.col("units_gap").desc(), "store_id", "product_id")
    )


def stock_cover_days(spark: SparkSession, root: str, days: int = 28) -> DataFrame:
    """Days each stock row lasts at the shop's recent paid sales rate for the product.

    The rate is paid units over the ``days`` calendar days ending on the
    latest paid order date in the feed (a one-row aggregate, broadcast).
    Units are summed per (shop, product) before meeting the stock rows.
    cover_days = on_hand x days / units; null when nothing sold in the
    window (a negative count, flagged by the stock check, gives a negative
    cover).  Every stock row appears.
    """
    t = Tables(spark, root)
    paid = paid_orders(t).select("order_id", "store_id", F.to_date("order_datetime").alias("day"))
    latest = paid.agg(F.max("day").alias("_latest"))
    recent = (
        paid.crossJoin(F.broadcast(latest))
        .filter(F.col("day") > F.date_sub(F.col("_latest"), days))
        .select("order_id", "store_id")
    )
    sold = lines_of(recent, t).groupBy("store_id", "product_id").agg(F.sum("quantity").alias("units_recent"))
    return (
        t.stock_levels.select("store_id", "product_id", F.col("quantity").alias("on_hand"))
        .join(sold, ["store_id", "product_id"], "left")
        .select(
            "store_id",
            "product_id",
            "on_hand",
            F.coalesce(F.col("units_recent"), F.lit(0)).cast("long").alias("units_recent"),
            F.try_divide(F.col("on_hand") * F.lit(float(days)), F.col("units_recent").cast("double")).alias(
                "cover_days"
            ),
        )
    )
