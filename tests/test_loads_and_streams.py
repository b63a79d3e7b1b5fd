"""Loads, upserts and streams: reruns, restarts, out-of-order versions and odd CSV text."""

import os

import pytest

from tillroll.operators.versions import latest_version
from tillroll.plans import loads
from tillroll.sources.files import VersionedTable
from tillroll.sources.tables import SCHEMAS, schema_of
from tables import money, ts, write_tables

ORDERS = [
    (1, 10, 1, 1, ts("2023-03-14 09:00:00"), "paid", "card", None, ts("2023-03-14 09:00:00")),
    (2, None, 1, 2, ts("2023-03-14 10:00:00"), "paid", "voucher", None, ts("2023-03-14 10:00:00")),
    (3, 99, 2, 2, ts("2023-03-15 10:00:00"), "void", None, None, ts("2023-03-15 10:00:00")),
    (1, 10, 1, 1, ts("2023-03-14 09:00:00"), "refunded", "card", None, ts("2023-05-01 00:00:00")),
    (1, 10, 1, 1, ts("2023-03-14 09:00:00"), "refunded", "card", None, ts("2023-05-01 00:00:00")),
]
LINES = [
    (1, 1, 100, 2, money("10.00"), money("0.00"), ts("2023-03-14 09:00:00")),
    (1, 1, 100, 2, money("10.00"), money("0.00"), ts("2023-03-14 09:00:00")),
    (1, 2, 100, 0, money("10.00"), money("0.00"), ts("2023-03-14 09:01:00")),
    (2, 1, 101, 1, money("5.00"), money("0.50"), ts("2023-03-14 10:00:00")),
    (8, 1, 101, 1, money("5.00"), money("0.50"), ts("2023-03-16 10:00:00")),
    (3, 1, 100, 4, money("10.00"), money("0.00"), ts("2023-03-20 10:00:00")),
]
CUSTOMERS = [(10, "Ana", "Lee", "a@x", None, "s", "c", "NY", "1", "Consumer", ts("2021-01-01 00:00:00"))]


@pytest.fixture()
def retail_root(spark, tmp_path):
    return write_tables(
        spark, str(tmp_path / "in"),
        {"shop_orders": ORDERS, "order_lines": LINES, "customers": CUSTOMERS,
         "stock_levels": [(1, 100, -2), (1, 101, 4)], "shops": [(1, "S1", "p", "e", "s", "c", "NY", "1")]},
    )


def test_retail_tables_load_rules_and_rerun(spark, retail_root, tmp_path):
    target = str(tmp_path / "out")
    first = {r.table_name: tuple(r)[1:] for r in loads.retail_tables_load(spark, retail_root, target).collect()}
    # both versions of order 1 load; the voucher order and the order of unknown customer 99 do not
    assert first["shop_orders"] == (5, 4, 2, 2)
    assert first["order_lines"] == (6, 5, 3, 2)  # zero quantity and order 8 missing
    assert first["stock_levels"] == (2, 2, 1, 1)
    rules = {r.rule for r in spark.read.parquet(f"{target}/quarantine/shop_orders").collect()}
    assert rules == {"payment_method_allowed", "order_customer_exists"}
    again = {r.table_name: tuple(r)[1:] for r in loads.retail_tables_load(spark, retail_root, target).collect()}
    assert again == first
    assert spark.read.parquet(f"{target}/tables/order_lines").count() == 3


def _files(folder):
    return {str(p.relative_to(folder)): p.stat().st_mtime_ns for p in folder.rglob("*.parquet")}


def test_uncommitted_version_is_invisible(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    table.write(spark.range(3))
    spark.range(10).write.parquet(str(tmp_path / "t" / "v=0000000002"))
    assert table.latest_version() == 1 and table.read().count() == 3
    assert table.write(spark.range(5), 1) == 1 and table.read().count() == 3


def _split_into_files(spark, rows, name, folder, parts):
    os.makedirs(folder, exist_ok=True)
    for i, chunk in enumerate(parts):
        spark.createDataFrame([rows[j] for j in chunk], schema_of(name)).coalesce(1).write.parquet(
            os.path.join(folder, f"part{i:03d}")
        )


def test_csv_round_trip_keeps_odd_text(spark, tmp_path):
    # made-up extract rows with quotes, separators, line breaks, blanks and accents
    rows = [
        (1, "O-1", "1/3/2023", "", "Std", "C-1", 'Zoë "Z" Ñúñez', "Consumer", "US", " Köln, Süd  ", "NY", "01234", "East",
         "P-1", "Furniture", "Tables", "Desk,\nlarge", 1.1, 1, 0.0, -0.5),
        (2, "O-2", "2/3/2023", None, "Std", "C-2", "", "Corporate", "US", "A", "NY", None, "East",
         "P-2", "Tech", "Phones", '""', 3.3333333333333335, 2, 0.25, 1e-07),
    ]
    root = write_tables(spark, str(tmp_path / "in"), {"store_extract": rows + rows[:1]})
    got = loads.extract_csv_roundtrip(spark, root, str(tmp_path / "csv"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(rows, key=str)
    raw = open([os.path.join(tmp_path, "csv", "store_extract", f) for f in os.listdir(tmp_path / "csv" / "store_extract") if f.endswith(".csv")][0], "rb").read()
    assert "Zoë".encode("latin-1") in raw


def test_backfill_keeps_null_without_lines_and_defaults_fill_omitted_columns(spark, retail_root, tmp_path):
    filled = {r.order_id: r.total_items for r in loads.orders_total_items_backfill(spark, retail_root, str(tmp_path / "b")).collect()}
    assert filled == {1: 2, 2: 1, 3: 4}
    no_lines = write_tables(spark, str(tmp_path / "nl"), {"shop_orders": ORDERS})
    assert {r.total_items for r in loads.orders_total_items_backfill(spark, no_lines, str(tmp_path / "b2")).collect()} == {None}
    appended = loads.append_with_defaults(spark, retail_root, str(tmp_path / "a")).collect()
    assert {(r.order_id, r.customer_id, r.status, r.payment_method) for r in appended} == {
        (1, 10, "paid", "card"), (2, None, "paid", "card"), (3, 99, "paid", "card")
    }


def test_loaded_tables_are_named_in_a_catalog_database(spark, retail_root, tmp_path):
    loads.retail_tables_load(spark, retail_root, str(tmp_path / "one"), database="retail_load_check")
    assert spark.table("retail_load_check.order_lines").count() == 3
    loads.retail_tables_load(spark, retail_root, str(tmp_path / "two"), database="retail_load_check")
    location = spark.sql("DESCRIBE TABLE EXTENDED retail_load_check.order_lines").filter("col_name = 'Location'").collect()
    assert location and location[0].data_type.endswith("two/tables/order_lines")
    assert spark.table("retail_load_check.shop_orders").count() == 2


def test_csv_folder_loads_back_to_the_same_tables(spark, data_dir, tmp_path):
    from tillroll.sources.files import load_csv_folder, write_csv
    from tillroll.sources.tables import RETAIL_TABLES, read_table

    root = os.path.join(data_dir, "sf0.001")
    for name in RETAIL_TABLES:
        write_csv(read_table(spark, root, name), str(tmp_path / "csv" / name))
    schemas = {name: SCHEMAS[name] for name in RETAIL_TABLES}
    load_csv_folder(spark, str(tmp_path / "csv"), str(tmp_path / "parquet"), schemas)
    for name in RETAIL_TABLES:
        original = read_table(spark, root, name)
        loaded = read_table(spark, str(tmp_path / "parquet"), name)
        assert original.exceptAll(loaded).count() == 0 and loaded.exceptAll(original).count() == 0, name
