"""Loads and table maintenance: typed loads with quarantine, normalising the flat
extract, current-state upserts, column backfills and appends with defaults.

Each job writes under a target folder (by default a fresh folder in the
session's shared work area) and returns what it wrote, read back.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_day_first
from tillroll.operators.profile import column_counts, duplicate_counts
from tillroll.operators.ranking import first_per_group
from tillroll.operators.versions import latest_version
from tillroll.plans.extract import ref_conflicts
from tillroll.plans.retail import ORDER_STATUSES, PAYMENT_METHODS, current_orders
from tillroll.sources.files import VersionedTable, read_csv, write_csv, write_parquet
from tillroll.sources.monthly import MonthlyTable, month_of, months_in
from tillroll.sources.storage import new_run_dir, written_once
from tillroll.sources.tables import RETAIL_TABLES, SCHEMAS, Tables

# Independent table loads submitted at the same time.
PARALLEL_LOADS = 4

# Tables that nearly every analysis joins on order_id.
JOINED_ON_ORDER = ("shop_orders", "order_lines")

# Keys that must always be filled, per table.
REQUIRED_KEYS = {
    "shops": ["store_id"],
    "staff": ["staff_id"],
    "products": ["product_id"],
    "stock_levels": ["store_id", "product_id"],
    "customers": ["customer_id"],
    "shop_orders": ["order_id", "updated_at"],
    "order_lines": ["order_id", "line_no"],
}


def _known_ids(parents: DataFrame, key: str, flag: str) -> DataFrame:
    """The distinct ids, written out first: a join on rows that are still grouped by its key
    couldn't be split where one id has many rows."""
    return written_once(parents.select(key).distinct(), "known_ids").withColumn(flag, F.lit(True))


def save_in_buckets(rows: DataFrame, table: str, path: str, key: str, buckets: int) -> None:
    """Store ``rows`` as a catalog table, dealt into ``buckets`` by ``key`` and sorted, at a new ``path``.

    Tables with the same buckets meet on the key without moving a row.  An external table's earlier
    files stay where they are."""
    dealt = rows.repartition(buckets, key).write.mode("overwrite").bucketBy(buckets, key).sortBy(key)
    dealt.option("path", path).saveAsTable(table)


def _rules(t: Tables, name: str, df: DataFrame) -> tuple[DataFrame, list[tuple[str, Column]]]:
    """The table's rules as (name, broken) pairs; a null outcome is not a break.

    Reference checks add a flag column by a left join to the parent's
    distinct keys, so each rule stays one column of the same row.
    """
    rules: list[tuple[str, Column]] = []
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in REQUIRED_KEYS[name]])
    rules.append((f"{name}_key_not_null", null_key))
    if name == "order_lines":
        rules.append(("line_quantity_positive", F.col("quantity") < 1))
        parents = _known_ids(t.shop_orders, "order_id", "_order_known")
        df = df.join(parents, "order_id", "left")
        rules.append(
            ("line_order_exists", F.col("order_id").isNotNull() & F.col("_order_known").isNull())
        )
    if name == "stock_levels":
        rules.append(("stock_not_negative", F.col("quantity") < 0))
    if name == "shop_orders":
        rules.append(("order_status_allowed", ~F.col("status").isin(list(ORDER_STATUSES))))
        rules.append(
            (
                "payment_method_allowed",
                F.col("payment_method").isNotNull()
                & ~F.col("payment_method").isin(list(PAYMENT_METHODS)),
            )
        )
        known = _known_ids(t.customers, "customer_id", "_customer_known")
        df = df.join(known, "customer_id", "left")
        rules.append(
            (
                "order_customer_exists",
                F.col("customer_id").isNotNull() & F.col("_customer_known").isNull(),
            )
        )
    return df, rules


def register_table(spark: SparkSession, database: str, name: str, path: str) -> None:
    """Name the Parquet data at ``path`` as ``database.name`` in the catalog.

    An existing entry is repointed to the new location rather than dropped,
    so no earlier data is ever deleted by the registration.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    qualified = f"`{database}`.`{name}`"
    if spark.catalog.tableExists(f"{database}.{name}"):
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
        spark.catalog.refreshTable(f"{database}.{name}")
    else:
        spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{path}'")


def retail_tables_load(
    spark: SparkSession, root: str, target: str | None = None, database: str | None = None, buckets: int | None = None
) -> DataFrame:
    """Load the raw retail tables with declared types and validate keys and rules.

    For each table, exact repeated rows collapse to one; a distinct row that
    breaks a rule goes to ``quarantine/<table>`` with the names of the broken
    rules, the rest to ``tables/<table>`` (each replacing any earlier run).
    With ``database``, each loaded table is also named ``database.<table>``
    in the catalog, and every job runs on them with ``catalog:<database>`` as its
    root.  With ``buckets`` too, orders and lines are stored in so many buckets by
    order, so joining them moves neither.  Returns per table: rows read, distinct, loaded and
    rejected.
    """
    t = Tables(spark, root)
    target = target or new_run_dir(spark, "retail_tables_load")
    in_buckets = JOINED_ON_ORDER if database and buckets else ()
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    def load_one(name: str) -> DataFrame:
        raw = t.read(name)
        columns = raw.columns
        flagged, rules = _rules(t, name, raw.distinct())
        broken = F.filter(
            F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(rule)) for rule, cond in rules]),
            lambda x: x.isNotNull(),
        )
        # the distinct, rule-checked rows are worked out once for both outputs
        staged = written_once(flagged.select(*columns, broken.alias("broken_rules")), "load_staged")
        good = staged.filter(F.size("broken_rules") == 0).select(*columns)
        if name in in_buckets:
            save_in_buckets(good, f"`{database}`.`{name}`", f"{target}/tables/{name}", "order_id", buckets)
        else:
            write_parquet(good, f"{target}/tables/{name}")
        write_parquet(
            staged.filter(F.size("broken_rules") > 0).select(
                *columns, F.col("broken_rules")[0].alias("rule"), "broken_rules"
            ),
            f"{target}/quarantine/{name}",
        )
        loaded = spark.read.parquet(f"{target}/tables/{name}").agg(F.count("*").alias("rows_loaded"))
        rejected = spark.read.parquet(f"{target}/quarantine/{name}").agg(
            F.count("*").alias("rows_rejected")
        )
        return (
            raw.agg(F.count("*").alias("rows_read"))
            .crossJoin(loaded)
            .crossJoin(rejected)
            .select(
                F.lit(name).alias("table_name"),
                "rows_read",
                (F.col("rows_loaded") + F.col("rows_rejected")).alias("rows_distinct"),
                "rows_loaded",
                "rows_rejected",
            )
        )

    # The tables are independent: their jobs are submitted side by side so the
    # scheduler can fill the cluster with several small loads at once.
    with ThreadPoolExecutor(max_workers=PARALLEL_LOADS) as pool:
        summaries = list(pool.map(load_one, RETAIL_TABLES))
    summary = reduce(DataFrame.unionByName, summaries)
    write_parquet(summary, f"{target}/load_summary")
    if database:
        for name in RETAIL_TABLES:
            if name in in_buckets:
                continue
            register_table(spark, database, name, f"{target}/tables/{name}")
    return spark.read.parquet(f"{target}/load_summary")


def extract_normalize_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Split the flat sales extract into customers, products, orders and order details.

    Writes under ``target``: a profile (row count, fill per column, repeated
    rows), a quarantine of rows whose order date does not parse, one row per
    customer_ref, product_ref and order_ref, the order details, a CSV export
    of each written table and the refs of all three kinds whose attributes conflict.
    Customers keep the attributes of their latest dated row; each order keeps
    its own location, so geographic totals follow where an order shipped.
    Returns the order details as written.
    """
    t = Tables(spark, root)
    target = target or new_run_dir(spark, "extract_normalize_load")
    raw = t.store_extract
    write_parquet(column_counts(raw), f"{target}/profile/columns")
    write_parquet(duplicate_counts(raw), f"{target}/profile/duplicates")
    write_parquet(
        raw.dropDuplicates(["row_id"])
        .withColumn("order_day", parse_day_first("order_date"))
        .withColumn("ship_day", parse_day_first("ship_date")),
        f"{target}/staged",
    )
    rows = spark.read.parquet(f"{target}/staged")
    write_parquet(
        rows.filter(F.col("order_day").isNull()).drop("order_day", "ship_day")
        .withColumn("rule", F.lit("order_date_parses")),
        f"{target}/quarantine",
    )
    good = rows.filter(F.col("order_day").isNotNull())
    latest_first = [F.col("order_day").desc(), F.col("row_id").desc()]
    customers = first_per_group(good, ["customer_ref"], latest_first).select(
        "customer_ref", "customer_name", "segment", "country", "city", "state", "postal_code", "region"
    )
    products = first_per_group(good, ["product_ref"], latest_first).select(
        "product_ref", "product_name", "category", "sub_category"
    )
    firsts = first_per_group(good, ["order_ref"], [F.col("row_id")]).select(
        "order_ref", "customer_ref", "ship_mode", "country", "city", "state", "postal_code", "region"
    )
    dates = good.groupBy("order_ref").agg(
        F.min("order_day").alias("order_date"), F.min("ship_day").alias("ship_date")
    )
    orders = firsts.join(dates, "order_ref")
    details = good.select(
        "row_id",
        "order_ref",
        "product_ref",
        "customer_ref",
        F.col("order_day").alias("order_date"),
        F.col("ship_day").alias("ship_date"),
        "ship_mode",
        "sales",
        "quantity",
        "discount",
        "profit",
    )
    def write_and_export(item: tuple[str, DataFrame]) -> None:
        name, df = item
        write_parquet(df, f"{target}/tables/{name}")
        write_csv(spark.read.parquet(f"{target}/tables/{name}"), f"{target}/csv/{name}")

    outputs = [("customers", customers), ("products", products), ("orders", orders), ("order_details", details)]
    with ThreadPoolExecutor(max_workers=PARALLEL_LOADS) as pool:
        list(pool.map(write_and_export, outputs))
    write_parquet(ref_conflicts(rows), f"{target}/conflicts")
    return spark.read.parquet(f"{target}/tables/order_details")


def upsert_latest(
    table: MonthlyTable, batch: DataFrame, keys: list[str], version: str, step: str | None = None
) -> list[str]:
    """Merge ``batch`` into the table, keeping the row with the greatest ``version`` per key.

    ``batch`` has the table's columns, ``month`` included; a key's month never changes.  Only months
    with a row that is newer than the stored one are rewritten.  They are returned, so merging the
    same rows again returns none.  A step that was stopped while it was published is completed first
    when it is named again.
    """
    step = step or uuid.uuid4().hex
    if table.is_staged(step):
        table.publish(step)
    arrived = written_once(latest_version(batch, keys, version), "upsert")
    stored = table.read(months_in(arrived))
    known = stored.select(*keys, F.col(version).alias("_stored_version"))
    newer = F.col("_stored_version").isNull() | (F.col(version) > F.col("_stored_version"))
    changed = written_once(arrived.join(known, keys, "left").where(newer).select(*batch.columns), "upsert")
    months = months_in(changed)
    if months:
        unchanged = table.read(months).join(changed.select(*keys), keys, "left_anti")
        table.stage(unchanged.unionByName(changed), step)
        table.publish(step)
    return months


def orders_by_month(spark: SparkSession, base: str) -> MonthlyTable:
    """The current-state orders, stored by the month in which an order was placed."""
    return MonthlyTable(spark, base, SCHEMAS["shop_orders"])


def order_status_upsert(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge the order feed into a current-state orders table keyed by order_id."""
    feed = Tables(spark, root).shop_orders
    table = orders_by_month(spark, target or new_run_dir(spark, "order_status_upsert"))
    upsert_latest(table, feed.withColumn("month", month_of("order_datetime")), ["order_id"], "updated_at")
    return table.read().select(*feed.columns)


def _catalog_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def orders_total_items_backfill(
    spark: SparkSession, root: str, target: str | None = None
) -> DataFrame:
    """Add total_items to a stored current-orders table and fill it from the order lines.

    The column is added to the stored table (old rows read null); the filled
    table is written to a new location.
    """
    t = Tables(spark, root)
    target = target or new_run_dir(spark, "orders_total_items_backfill")
    name = _catalog_name("orders_current")
    write_parquet(current_orders(t), f"{target}/v1")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{target}/v1'")
    spark.sql(f"ALTER TABLE {name} ADD COLUMNS (total_items BIGINT)")
    stored = spark.table(name)
    sums = (
        t.order_lines.filter(F.col("quantity") >= 1)
        .dropDuplicates(["order_id", "line_no"])
        .groupBy("order_id")
        .agg(F.sum("quantity").alias("_items"))
    )
    filled = stored.join(sums, "order_id", "left").select(
        *[c for c in stored.columns if c != "total_items"],
        F.when(F.col("_items").isNotNull(), F.col("_items"))
        .otherwise(F.col("total_items"))
        .cast("long")
        .alias("total_items"),
    )
    write_parquet(filled, f"{target}/v2")
    spark.sql(f"DROP TABLE {name}")  # the rows stay in their folders
    return spark.read.schema(filled.schema).parquet(f"{target}/v2")


def product_last_sold_update(
    spark: SparkSession, root: str, target: str | None = None
) -> DataFrame:
    """Rewrite the products table with last_sold_at from paid order lines, as a new version."""
    t = Tables(spark, root)
    table = VersionedTable(spark, target or new_run_dir(spark, "product_last_sold_update"))
    table.write(t.products)
    products = table.read()
    paid = current_orders(t).filter(F.col("status") == "paid").select("order_id", "order_datetime")
    last = (
        t.order_lines.filter(F.col("quantity") >= 1)
        .select("order_id", "product_id")
        .join(paid, "order_id")
        .groupBy("product_id")
        .agg(F.max("order_datetime").alias("last_sold_at"))
    )
    table.write(products.join(last, "product_id", "left").select(*products.columns, "last_sold_at"))
    return table.read()


ORDER_DEFAULTS_DDL = (
    "order_id BIGINT, customer_id BIGINT, store_id INT, staff_id INT, "
    "order_datetime TIMESTAMP_NTZ, status STRING DEFAULT 'paid', "
    "payment_method STRING DEFAULT 'card'"
)


def append_with_defaults(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Append a batch naming only some columns to a typed orders table with defaults.

    The batch is the current orders' ids, customer, shop, staff and time; it
    is inserted by column name, and status and payment_method take their
    declared defaults.  An explicit null stays null.
    """
    t = Tables(spark, root)
    target = target or new_run_dir(spark, "append_with_defaults")
    name = _catalog_name("orders_typed")
    place = f"{target}/{name}"
    spark.sql(f"CREATE TABLE {name} ({ORDER_DEFAULTS_DDL}) USING parquet LOCATION '{place}'")
    batch = current_orders(t).select("order_id", "customer_id", "store_id", "staff_id", "order_datetime")
    spark.sql(
        f"INSERT INTO {name} (order_id, customer_id, store_id, staff_id, order_datetime) "
        "SELECT order_id, customer_id, store_id, staff_id, order_datetime FROM {batch}",
        batch=batch,
    )
    schema = spark.table(name).schema
    spark.sql(f"DROP TABLE {name}")  # the rows stay in their own folder
    return spark.read.schema(schema).parquet(place)


LATIN_1 = "ISO-8859-1"


def extract_csv_roundtrip(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Export the distinct extract rows as headed Latin-1 CSV and read them back typed."""
    t = Tables(spark, root)
    target = target or new_run_dir(spark, "extract_csv_roundtrip")
    write_csv(t.store_extract.distinct(), f"{target}/store_extract", encoding=LATIN_1)
    return read_csv(spark, f"{target}/store_extract", SCHEMAS["store_extract"], encoding=LATIN_1)
