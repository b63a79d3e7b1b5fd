"""Customer accounts as people: which accounts belong together, and what a person is worth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.components import connected_components, links_by_shared_values
from tillroll.operators.ranking import rows_below
from tillroll.plans.retail import lines_of, paid_orders
from tillroll.sources.files import write_parquet
from tillroll.sources.storage import delete_folder, is_file, new_run_dir, path_exists, written_once
from tillroll.sources.tables import Tables, table_path


def _key(kind: str, *parts: Column) -> Column:
    """A value that links accounts, null if one of its parts is null or blank."""
    filled = [F.nullif(part, F.lit("")) for part in parts]
    return F.concat(F.lit(kind), *[x for part in filled for x in (F.lit("\n"), part)])


def master_accounts(customers: DataFrame) -> DataFrame:
    """Each account with the least id of its person's accounts and their number.

    Accounts belong to one person if they share an email, or a phone and a last name, directly or
    through other accounts.  Case and blanks around a value don't matter, nor does how a phone is
    punctuated.  Missing values link nothing."""
    email, name = F.lower(F.trim("email")), F.lower(F.trim("last_name"))
    digits = F.regexp_replace("phone", "[^0-9]", "")
    values = customers.select(
        "customer_id", F.explode(F.array(_key("email", email), _key("phone", digits, name))).alias("value")
    ).where("value IS NOT NULL")
    masters = connected_components(links_by_shared_values(values, "customer_id", "value"))
    accounts = customers.select("customer_id").distinct()
    grouped = written_once(
        accounts.join(masters, F.col("customer_id") == F.col("node"), "left").select(
            "customer_id", F.coalesce("least", "customer_id").alias("master_id")
        ),
        "customer_master",
    )
    sizes = written_once(grouped.groupBy("master_id").agg(F.count("*").alias("n_accounts")), "customer_master")
    return grouped.join(sizes, "master_id").select("customer_id", "master_id", "n_accounts")


def customer_master(spark: SparkSession, root: str) -> DataFrame:
    """One master id per person over all customer accounts."""
    return master_accounts(Tables(spark, root).customers)


def customer_rfm(spark: SparkSession, root: str, scores: int = 5) -> DataFrame:
    """Every paying customer scored from 1 to 5 by how recently, how often and for how much they bought.

    A score says what share of the customers did worse, so equal customers score the same."""
    t = Tables(spark, root)
    paid = paid_orders(t).where("customer_id IS NOT NULL").select("order_id", "customer_id", F.to_date("order_datetime").alias("day"))
    net = F.col("quantity") * F.col("list_price") * (1 - F.col("discount"))
    spent = lines_of(paid.select("order_id"), t).groupBy("order_id").agg(F.sum(net).alias("net"))
    customers = written_once(
        paid.join(spent, "order_id", "left").groupBy("customer_id").agg(
            F.max("day").alias("last_order_date"), F.count("*").alias("n_orders"),
            F.coalesce(F.sum("net"), F.lit(0)).cast("decimal(38,4)").alias("spend"),
        ),
        "customer_rfm",
    )
    n = customers.count()
    scored = customers
    for measure, score in (("last_order_date", "recency_score"), ("n_orders", "frequency_score"), ("spend", "monetary_score")):
        behind = rows_below(scored, measure, "behind")
        scored = behind.withColumn(score, F.expr(f"CAST(1 + {scores} * behind DIV {n} AS INT)")).drop("behind")
    return scored.select(*customers.columns, "recency_score", "frequency_score", "monetary_score")


def _erased(rows: DataFrame, name: str, ids: Sequence[int]) -> DataFrame:
    """``rows`` without the customers: their own rows go, their orders become those of guests."""
    hit = F.coalesce(F.col("customer_id").isin(list(ids)), F.lit(False))
    if name == "customers":
        return rows.where(~hit)
    return rows.withColumn("customer_id", F.when(~hit, F.col("customer_id")))


def _complete(spark: SparkSession, path: str) -> bool:
    """A single file, or a folder that Spark finished writing."""
    return is_file(spark, path) or path_exists(spark, f"{path}/_SUCCESS")


def erase_customers(spark: SparkSession, folder: str, ids: Sequence[int]) -> DataFrame:
    """Rewrite ``customers`` and ``shop_orders`` under ``folder`` without the given ids.

    Both new tables are written beside the old ones and checked before either replaces anything.
    If a run stops while replacing, the next one first completes it from what stands beside.
    Returns per table its rows before, the rows removed and the rows that lost their customer."""
    tables, aside = ("customers", "shop_orders"), f"{folder}/erasing"
    if all(_complete(spark, table_path(aside, name)) for name in tables) and not all(
        _complete(spark, table_path(folder, name)) for name in tables
    ):
        for name in tables:
            write_parquet(Tables(spark, aside).read(name), table_path(folder, name))
    report = []
    for name in tables:
        stored = Tables(spark, folder).read(name)
        write_parquet(_erased(stored, name, ids), table_path(aside, name))
        counts = [F.count("*"), F.count("customer_id"), F.count_if(F.col("customer_id").isin(list(ids)))]
        rows, known, hits = stored.agg(*counts).first()
        removed, changed = (hits, 0) if name == "customers" else (0, hits)
        if tuple(Tables(spark, aside).read(name).agg(*counts).first()) != (rows - removed, known - hits, 0):
            raise RuntimeError(f"the new {name} table lacks rows or still holds an erased id; nothing was replaced")
        report.append((name, rows, removed, changed))
    for name in tables:
        write_parquet(Tables(spark, aside).read(name), table_path(folder, name))
    delete_folder(spark, aside)
    return spark.createDataFrame(report, "table_name STRING, rows_before BIGINT, rows_removed BIGINT, rows_changed BIGINT")


def customer_erasure(
    spark: SparkSession, root: str, ids: Sequence[int] = (5000002, 5000017, 5000042), target: str | None = None
) -> DataFrame:
    """Store the customer and order tables in ``target`` and erase customers there on their request."""
    target = target or new_run_dir(spark, "customer_erasure")
    for name in ("customers", "shop_orders"):
        write_parquet(Tables(spark, root).read(name), table_path(target, name))
    return erase_customers(spark, target, ids)
