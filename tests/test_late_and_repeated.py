"""Rows that come late, twice or before what they refer to, with results worked out by hand."""

import os

from pyspark.sql import functions as F

from tillroll.functions.formats import cents_to_amount, money_text, ratio_hundredths
from tillroll.plans import loads
from tillroll.sources.tables import schema_of
from tables import money, ts, write_tables

ORDERS = [
    (1, 10, 1, 1, ts("2023-03-14 09:00:00"), "paid", "card", None, ts("2023-03-14 09:00:00")),
    (2, 11, 1, 1, ts("2023-04-20 09:00:00"), "paid", "card", None, ts("2023-04-20 09:00:00")),
]


def _line(order_id, line_no, quantity, loaded):
    return (order_id, line_no, 100, quantity, money("10.00"), money("0.00"), ts(loaded))


def _arrive(spark, landing, name, table, rows):
    spark.createDataFrame(rows, schema_of(table)).coalesce(1).write.parquet(os.path.join(landing, name))


def _units(df):
    return {str(r.order_date): (r.units, r.line_count) for r in df.collect()}


def test_appending_again_starts_from_an_empty_table(spark, tmp_path):
    root = write_tables(spark, str(tmp_path / "root"), {"shop_orders": ORDERS})
    before = {t.name for t in spark.catalog.listTables()}
    for _ in range(2):
        assert loads.append_with_defaults(spark, root, str(tmp_path / "out")).count() == 2
    assert {t.name for t in spark.catalog.listTables()} == before


def test_ratios_round_once_and_labels_are_readable(spark):
    rows = [("1249997", "10000000"), ("-125", "1000"), ("125", "1000"), ("1", "0")]
    df = spark.createDataFrame([(money(a), money(b)) for a, b in rows], "p decimal(38,10), w decimal(38,10)")
    got = [r[0] for r in df.select(ratio_hundredths(F.col("p"), F.col("w"))).collect()]
    assert got == [0.12, -0.13, 0.13, None]
    label = spark.range(1).select(money_text(F.lit(-1234.5)), cents_to_amount(F.lit(1999))).first()
    assert (label[0], str(label[1])) == ("-$1,234.50", "19.99")
