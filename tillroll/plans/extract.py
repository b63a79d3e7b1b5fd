"""Profit, sales and shipping analyses over the flat sales extract.

The extract repeats customer, order and product attributes on every line and
may hold exact repeated rows; each analysis counts a row_id once.  Float
money is summed as DECIMAL(38,10) so totals do not depend on partitioning or
addition order, then rounded half away from zero where a report rounds.
Dates are day-first text and are parsed with the shared day-first parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.formats import cents_to_amount, percent_text, ratio_hundredths, whole_money_text
from tillroll.functions.dates import parse_day_first, parse_iso
from tillroll.operators.ranking import top_k
from tillroll.sources.files import write_parquet
from tillroll.sources.tables import Tables


def extract_lines(t: Tables) -> DataFrame:
    """One row per row_id (repeated rows are copies)."""
    return t.store_extract.dropDuplicates(["row_id"])


def exact_sum(col: str) -> Column:
    return F.sum(F.col(col).cast("decimal(38,10)"))


def cents(total: Column) -> Column:
    return F.round(total, 2).cast("double")


def _totals(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    return df.groupBy(key).agg(exact_sum(value).alias(name))


def _best(df: DataFrame, key: str, value: str) -> DataFrame:
    return top_k(df, [F.col(value).desc(), F.col(key).asc()], 1)


def _tops(lines: DataFrame, value: str, **columns: str) -> DataFrame:
    """For each named column, the entry with the greatest total, ties to the first in text order.

    Grouping sets total all columns in one pass over the lines."""
    totals = lines.groupingSets([[F.col(c)] for c in columns.values()], *columns.values()).agg(
        exact_sum(value).alias("_total"), *[F.grouping(c).alias(f"_no_{c}") for c in columns.values()]
    )

    def top(column: str) -> Column:
        order = F.when(F.col(f"_no_{column}") == 0, F.struct(-F.col("_total"), F.col(column)))
        return F.min_by(column, order)

    found = totals.agg(F.count("*").alias("_n"), *[top(c).alias(name) for name, c in columns.items()])
    return found.where("_n > 0").drop("_n")


def segment_sales_profit(spark: SparkSession, root: str) -> DataFrame:
    """Sales and profit per customer segment, rounded to cents."""
    t = Tables(spark, root)
    return extract_lines(t).groupBy(F.col("segment").alias("customer_category")).agg(
        cents(exact_sum("sales")).alias("total_sales"),
        cents(exact_sum("profit")).alias("total_profit"),
    )


def top_customers_sales(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k customer refs with the highest sales (grouped by ref, never by name)."""
    t = Tables(spark, root)
    per = extract_lines(t).groupBy("customer_ref").agg(
        F.min("customer_name").alias("customer_name"), exact_sum("sales").alias("_sales")
    )
    return top_k(per, [F.col("_sales").desc(), F.col("customer_ref")], k).select(
        "customer_ref", "customer_name", cents(F.col("_sales")).alias("total_sales")
    )


def category_profit(spark: SparkSession, root: str) -> DataFrame:
    """Profit per product category, rounded to cents."""
    t = Tables(spark, root)
    return extract_lines(t).groupBy("category").agg(cents(exact_sum("profit")).alias("total_profit"))


def top_category_and_subcategory(spark: SparkSession, root: str) -> DataFrame:
    """The most profitable category and subcategory, each chosen on its own, in one row."""
    t = Tables(spark, root)
    return _tops(extract_lines(t), "profit", top_category="category", top_subcategory="sub_category")


def subcategory_profit(spark: SparkSession, root: str, category: str = "Furniture") -> DataFrame:
    """Profit per subcategory inside one category."""
    t = Tables(spark, root)
    return (
        extract_lines(t)
        .filter(F.col("category") == category)
        .groupBy(F.col("sub_category").alias("subcategory"))
        .agg(cents(exact_sum("profit")).alias("total_profit"))
    )


def category_avg_discount(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted mean line discount per category."""
    t = Tables(spark, root)
    return extract_lines(t).groupBy("category").agg(
        F.avg(F.col("discount").cast("decimal(38,10)")).cast("double").alias("avg_discount")
    )


def top_state_sales(spark: SparkSession, root: str) -> DataFrame:
    """The state with the highest sales, each line counted in the state it carries."""
    t = Tables(spark, root)
    best = _best(_totals(extract_lines(t), "state", "sales", "_s"), "state", "_s")
    return best.select(
        F.col("state").alias("top_selling_state"), cents(F.col("_s")).alias("total_sales")
    )


def top_state_and_region(spark: SparkSession, root: str) -> DataFrame:
    """The best-selling state and the best-selling region, each chosen on its own."""
    t = Tables(spark, root)
    return _tops(extract_lines(t), "sales", top_state="state", top_region="region")


def extract_orders(t: Tables) -> DataFrame:
    """One row per order_ref with its smallest parsed order and ship dates."""
    return t.store_extract.groupBy("order_ref").agg(
        F.min(parse_day_first("order_date")).alias("order_day"),
        F.min(parse_day_first("ship_date")).alias("ship_day"),
    )


def _delays(t: Tables) -> DataFrame:
    return (
        extract_orders(t)
        .filter(F.col("order_day").isNotNull() & F.col("ship_day").isNotNull())
        .select(F.datediff("ship_day", "order_day").alias("delay"))
    )


def late_shipments(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Orders shipped more than n days after they were ordered."""
    t = Tables(spark, root)
    return _delays(t).agg(F.count_if(F.col("delay") > n).alias("late_shipments"))


def shipment_punctuality(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """On-time (delay <= n) and late (> n) orders counted in one pass."""
    t = Tables(spark, root)
    return _delays(t).agg(
        F.count_if(F.col("delay") <= n).alias("on_time_shipments"),
        F.count_if(F.col("delay") > n).alias("late_shipments"),
    )


def shipment_status_share(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """One row per shipment status, 'On Time' and 'Late', with count and percent."""
    counts = shipment_punctuality(spark, root, n)
    stacked = counts.select(
        F.explode(
            F.array(
                F.struct(F.lit("On Time").alias("status"), F.col("on_time_shipments").alias("shipments")),
                F.struct(F.lit("Late").alias("status"), F.col("late_shipments").alias("shipments")),
            )
        ).alias("s"),
        (F.col("on_time_shipments") + F.col("late_shipments")).alias("_total"),
    )
    return stacked.select(
        "s.status",
        "s.shipments",
        F.try_divide(F.col("s.shipments").cast("double") * 100, F.col("_total").cast("double")).alias("pct"),
    )


def _dated_lines(t: Tables) -> DataFrame:
    return extract_lines(t).withColumn("_day", parse_day_first("order_date")).filter(
        F.col("_day").isNotNull()
    )


def peak_sales_period(spark: SparkSession, root: str, grain: str = "month") -> DataFrame:
    """The month of the year (years pooled) or the year with the highest sales."""
    if grain not in ("month", "year"):
        raise ValueError("grain is 'month' or 'year'")
    t = Tables(spark, root)
    fmt = "MM" if grain == "month" else "yyyy"
    per = _dated_lines(t).groupBy(F.date_format("_day", fmt).alias("period")).agg(
        exact_sum("sales").alias("_s")
    )
    return _best(per, "period", "_s").select("period", cents(F.col("_s")).alias("total_sales"))


def sales_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Sales per month of the year, years pooled, rounded to cents."""
    t = Tables(spark, root)
    return _dated_lines(t).groupBy(F.date_format("_day", "MM").alias("month")).agg(
        cents(exact_sum("sales")).alias("total_sales")
    )


def most_ordered_products(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k product refs with the most units ordered, ties by ref."""
    t = Tables(spark, root)
    per = extract_lines(t).groupBy("product_ref").agg(
        F.min("product_name").alias("product_name"), F.sum("quantity").alias("frequency")
    )
    return top_k(per, [F.col("frequency").desc(), F.col("product_ref")], k)


def repeat_customers(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Customer refs with more than n distinct orders.

    Distinct (customer, order) pairs are formed first, so the count needs no
    per-group distinct set.
    """
    t = Tables(spark, root)
    x = t.store_extract
    orders = x.select("customer_ref", "order_ref").distinct().groupBy("customer_ref").agg(
        F.count("*").alias("total_orders")
    )
    names = x.groupBy("customer_ref").agg(F.min("customer_name").alias("customer_name"))
    return (
        orders.filter(F.col("total_orders") > n)
        .join(names, "customer_ref")
        .select("customer_ref", "customer_name", "total_orders")
    )


def _margin(df: DataFrame, key: Column) -> DataFrame:
    return df.groupBy(key).agg(
        ratio_hundredths(exact_sum("profit"), exact_sum("sales")).alias("profit_margin")
    )


def category_margin(spark: SparkSession, root: str) -> DataFrame:
    """Total profit over total sales per category (a ratio of sums)."""
    return _margin(extract_lines(Tables(spark, root)), F.col("category"))


def segment_margin(spark: SparkSession, root: str) -> DataFrame:
    """Total profit over total sales per customer segment."""
    return _margin(extract_lines(Tables(spark, root)), F.col("segment").alias("customer_category"))


CUSTOMER_ATTRIBUTES = ("customer_name", "segment", "city", "state", "postal_code", "region")


def customer_versions(x: DataFrame) -> DataFrame:
    """Per customer_ref: distinct attribute combinations and distinct rows."""
    versions = (
        x.select("customer_ref", *CUSTOMER_ATTRIBUTES)
        .distinct()
        .groupBy("customer_ref")
        .agg(F.count("*").alias("n_versions"))
    )
    rows = x.select("customer_ref", "row_id").distinct().groupBy("customer_ref").agg(
        F.count("*").alias("n_rows")
    )
    return versions.join(rows, "customer_ref")


def extract_dimension_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Customer refs whose descriptive attributes differ between rows."""
    t = Tables(spark, root)
    return customer_versions(t.store_extract).filter(F.col("n_versions") > 1)


REF_ATTRIBUTES = {
    "customer": ("customer_ref", CUSTOMER_ATTRIBUTES),
    "product": ("product_ref", ("category", "sub_category", "product_name")),
    "order": ("order_ref", ("order_date", "ship_date", "ship_mode", "customer_ref")),
}


def ref_conflicts(lines: DataFrame) -> DataFrame:
    """Attributes with more than one value among the lines of a customer, product or order ref.

    Dates count by the day they name.  Every line is counted under its three refs in one
    aggregation over whole attribute sets, so the steps after it see each distinct set once,
    however many lines a ref has.  Returns (kind, ref, attribute, n_values, n_rows)."""
    dates = {c: parse_day_first(c).cast("string") for c in ("order_date", "ship_date")}

    def under(kind: str) -> Column:
        ref, attributes = REF_ATTRIBUTES[kind]
        named = [F.struct(F.lit(a).alias("attribute"), dates.get(a, F.col(a)).alias("value")) for a in attributes]
        return F.struct(F.lit(kind).alias("kind"), F.col(ref).alias("ref"), F.array(*named).alias("attributes"))

    sets = lines.select(F.inline(F.array(*map(under, REF_ATTRIBUTES))))
    counted = sets.groupBy("kind", "ref", "attributes").agg(F.count("*").alias("n"))
    values = counted.select("kind", "ref", F.inline("attributes"), "n").groupBy("kind", "ref", "attribute", "value")
    return (
        values.agg(F.sum("n").alias("n"))
        .groupBy("kind", "ref", "attribute")
        .agg(F.count("*").alias("n_values"), F.sum("n").alias("n_rows"))
        .where("n_values > 1")
    )


def extract_ref_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """References of the extract whose attributes disagree, naming the attribute to correct."""
    return ref_conflicts(extract_lines(Tables(spark, root)))


def customer_address_history(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's addresses in time order, valid from one order date until before the next run's.

    The day's line with the highest row_id gives the address of a day; lines without a
    valid order date say nothing.  Moving back to an earlier address starts a new period."""
    t = Tables(spark, root)
    days = (
        t.store_extract.select(
            "customer_ref", parse_day_first("order_date").alias("day"), "row_id",
            F.struct("city", "state", "region").alias("address"),
        )
        .where("day IS NOT NULL")
        .groupBy("customer_ref", "day")
        .agg(F.max_by("address", "row_id").alias("address"))
    )
    in_time = Window.partitionBy("customer_ref").orderBy("day")
    before = F.lag("address").over(in_time)
    return (
        days.withColumn("moved", before.isNull() | (before != F.col("address")))
        .where("moved")
        .select(
            "customer_ref", F.col("day").alias("valid_from"), F.lead("day").over(in_time).alias("valid_to"), "address.*"
        )
    )


def chart_pack(spark: SparkSession, root: str, top: int = 5, days: int = 3) -> DataFrame:
    """The bars and slices of the sales report's charts, each with its value and printed label."""
    t = Tables(spark, root)
    lines = extract_lines(t)

    def money(chart: str, rows: DataFrame, item: str, value: str) -> DataFrame:
        total = rows.groupBy(F.col(item).alias("item")).agg(F.round(exact_sum(value), 2).alias("total"))
        return total.select(
            F.lit(chart).alias("chart"), "item", F.col("item").alias("caption"),
            F.col("total").cast("double").alias("value"), whole_money_text(F.col("total")).alias("label"),
        )

    products = lines.groupBy("product_ref").agg(F.sum("quantity").alias("units"), F.min("product_name").alias("name"))
    best = top_k(products, [F.col("units").desc(), F.col("product_ref").asc()], top).select(
        F.lit("top_products").alias("chart"), F.col("product_ref").alias("item"), F.col("name").alias("caption"),
        F.col("units").cast("double").alias("value"), F.col("units").cast("string").alias("label"),
    )
    shipments = shipment_punctuality(spark, root, days).select(
        (F.col("on_time_shipments") + F.col("late_shipments")).alias("all"),
        F.inline(
            F.array(
                F.struct(F.lit("On Time").alias("item"), F.col("on_time_shipments").alias("n")),
                F.struct(F.lit("Late").alias("item"), F.col("late_shipments").alias("n")),
            )
        ),
    )
    delay = shipments.select(
        F.lit("shipment_delay").alias("chart"), "item", F.col("item").alias("caption"),
        F.col("n").cast("double").alias("value"), percent_text("n", "all").alias("label"),
    )
    return (
        money("segment_sales", lines, "segment", "sales")
        .unionAll(money("category_profit", lines, "category", "profit"))
        .unionAll(money("technology_profit", lines.where("category = 'Technology'"), "sub_category", "profit"))
        .unionAll(best)
        .unionAll(delay)
    )


def convert_invoices(invoices: DataFrame, failures: str) -> DataFrame:
    """Add ``order_date``, ``date_ok`` and ``total_dollars`` to lines with ISO text dates and totals in cents.

    A date that fails to parse is null and stops nothing; the folder ``failures`` gets
    those lines with their text, replacing an earlier report."""
    converted = invoices.withColumns(
        {"order_date": parse_iso("date_text"), "total_dollars": cents_to_amount(F.col("total_cents"))}
    ).withColumn("date_ok", F.col("order_date").isNotNull())
    write_parquet(converted.where("NOT date_ok").select("row_id", "order_ref", "date_text"), failures)
    return converted.select(
        "row_id", "order_ref", "date_text", "order_date", "date_ok", "total_cents", "total_dollars"
    )
