"""Imported CSV folders and invoices, chart labels and the demand forecast, on small made-up rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.functions.formats import whole_money_text
from tillroll.plans import extract, planning
from tillroll.sources.files import load_csv_folder

from tables import d, money, ts, write_tables


def test_null_text_is_null_in_every_type_and_all_else_stays(spark, scratch):
    with open(f"{scratch}/things.csv", "w", encoding="utf-8", newline="") as f:
        f.write('id,name,price,day\n1,NULL,NULL,NULL\n2, é ,1.50,2024-02-29\n3,,2,NULL\n4,"a ""b"",\nc",3,NULL\nNULL,"",4,NULL\n')
    schema = {"things": "id INT, name STRING, price DECIMAL(5,2), day DATE"}
    for _ in range(2):  # a second load replaces the first
        assert load_csv_folder(spark, scratch, f"{scratch}/out", schema, null_text="NULL") == ["things"]
    rows = {tuple(r) for r in spark.read.parquet(f"{scratch}/out/things.parquet").collect()}
    assert rows == {
        (1, None, None, None),
        (2, " é ", Decimal("1.50"), dt.date(2024, 2, 29)),
        (3, "", Decimal("2.00"), None),
        (4, 'a "b",\nc', Decimal("3.00"), None),
        (None, "", Decimal("4.00"), None),
    }


def test_misfit_value_stops_the_load(spark, scratch):
    with open(f"{scratch}/things.csv", "w", encoding="utf-8") as f:
        f.write("id\nsix\n")
    with pytest.raises(Exception):
        load_csv_folder(spark, scratch, f"{scratch}/out", {"things": "id INT"}, null_text="NULL")


def test_invoices_keep_lines_with_bad_dates_and_report_them(spark, scratch):
    texts = ["2024-02-29", "2023-02-31", "soon", "", None, "2024-1-5"]
    rows = [(i, f"o{i}", text, 1999 - 2000 * i) for i, text in enumerate(texts)]
    invoices = spark.createDataFrame(rows, "row_id long, order_ref string, date_text string, total_cents long")
    found = {r.row_id: r for r in extract.convert_invoices(invoices, f"{scratch}/failed").collect()}
    assert {i: r.order_date for i, r in found.items() if r.date_ok} == {0: dt.date(2024, 2, 29)}
    assert [found[i].total_dollars for i in (0, 1)] == [Decimal("19.99"), Decimal("-0.01")]
    failed = {(r.row_id, r.date_text) for r in spark.read.parquet(f"{scratch}/failed").collect()}
    assert failed == {(i, text) for i, text in enumerate(texts) if i}


def test_whole_money_labels(spark):
    amounts = ["1234.50", "1235.50", "-1234.49", "-0.30", "0.00"]
    df = spark.createDataFrame([(money(a),) for a in amounts], "amount decimal(20,2)")
    labels = [r[0] for r in df.select(whole_money_text(F.col("amount"))).collect()]
    assert labels == ["$1,234", "$1,236", "$-1,234", "$0", "$0"]


def test_charts_from_hand_worked_lines(spark, scratch):
    def line(row, order, shipped, category, sub, product, name, sales, quantity, profit):
        return (
            row, order, "1/3/2024", shipped, "m", "c", "n", "Home", "x", "y", "z", "0", "r", product, category, sub,
            name, sales, quantity, 0.0, profit,
        )

    rows = [
        line(1, "a", "4/3/2024", "Technology", "Phones", "p1", "B", 1000.505, 2, -10.5),
        line(1, "a", "4/3/2024", "Technology", "Phones", "p1", "B", 1000.505, 2, -10.5),
        line(2, "b", "05-03-2024", "Furniture", "Chairs", "p1", "A", 234.0, 3, 7.0),
        line(3, "c", "31/02/2024", "Technology", "Copiers", "p2", "C", 0.0, 5, 0.0),
    ]
    root = write_tables(spark, scratch, {"store_extract": rows})
    assert {tuple(r) for r in extract.chart_pack(spark, root).collect()} == {
        ("segment_sales", "Home", "Home", 1234.51, "$1,235"),
        ("category_profit", "Technology", "Technology", -10.5, "$-10"),
        ("category_profit", "Furniture", "Furniture", 7.0, "$7"),
        ("technology_profit", "Phones", "Phones", -10.5, "$-10"),
        ("technology_profit", "Copiers", "Copiers", 0.0, "$0"),
        ("top_products", "p1", "A", 5.0, "5"),
        ("top_products", "p2", "C", 5.0, "5"),
        ("shipment_delay", "On Time", "On Time", 1.0, "50.0%"),
        ("shipment_delay", "Late", "Late", 1.0, "50.0%"),
    }


def test_forecast_weeks_and_means(spark, scratch):
    sunday = dt.date(2024, 6, 30)  # the last paid order ends its week
    orders, lines = [], []
    for ago in range(14):
        day = sunday - dt.timedelta(weeks=ago)
        at = ts(f"{day} 12:00:00")
        orders.append((ago, None, 1, 1, at, "paid", "cash", None, at))
        lines.append((ago, 1, 7, ago + 1, money("1.00"), money("0.00"), at))
    late = ts("2024-06-25 09:00:00")  # a product that only sold in the test weeks has no forecast
    orders.append((99, None, 2, 1, late, "paid", "cash", None, late))
    lines.append((99, 1, 7, 1, money("1.00"), money("0.00"), late))
    products = [(7, "Bolt", "Acme", "Parts", "Small", 2024, money("1.00"))]
    root = write_tables(spark, scratch, {"shop_orders": orders, "order_lines": lines, "products": products})
    found = sorted(tuple(r) for r in planning.demand_forecast(spark, root).collect())
    first = d("2024-06-03")
    expected = [(1, "Parts", first + dt.timedelta(weeks=i), 4 - i, sum(range(5, 13)) / 8) for i in range(4)]
    expected += [(1, "Parts", first + dt.timedelta(weeks=i), None, sum(range(1, 9)) / 8) for i in range(4, 8)]
    assert found == expected
