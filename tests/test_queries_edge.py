"""Analyses on small invented tables with the awkward cases spelled out."""

import pytest

from tillroll.plans import extract, reports, volume
from tables import money, ts, write_tables

SHOPS = [(1, "North #1", "p", "e", "s", "Bellmont", "NY", "01234"), (2, "South #2", "p", "e", "s", "Ash", "CA", "90000")]
CUSTOMERS = [
    (10, "Ana", "Lee", "a@x", None, "s", " bellMONT ", "NY", "1", "Consumer", ts("2021-01-01 00:00:00")),
    (10, "Ana", "Lee", "a@x", None, "s", " bellMONT ", "NY", "1", "Consumer", ts("2021-01-01 00:00:00")),
    (11, "Bo", "Kim", None, None, "s", None, "NULL", None, "Corporate", ts("2021-01-02 00:00:00")),
    (12, "Cy", "Ng", "c@x", None, "s", "Ash", "ca", "2", "Home Office", ts("2021-01-03 00:00:00")),
]
PRODUCTS = [
    (100, "Blend One", "B", "Coffee", "Beans", 2022, money("10.00")),
    (101, "Mug", "B", "Merch", "Cups", None, money("10.00")),
    (102, "Bike X", "B", "Bikes", "Road", 2023, money("900.00")),
    (103, "Bike Y", "B", "Bikes", "Road", 2023, money("900.00")),
    (104, "Never", "B", "Merch", "Cups", 2023, money("5.00")),
]
ORDERS = [
    # order 1: paid, then refunded later (arrives first in the feed)
    (1, 10, 1, 1, ts("2023-03-14 09:00:00"), "refunded", "card", None, ts("2023-04-01 00:00:00")),
    (1, 10, 1, 1, ts("2023-03-14 09:00:00"), "paid", "card", None, ts("2023-03-14 09:00:00")),
    (2, 10, 2, 1, ts("2023-03-15 10:00:00"), "paid", "app", None, ts("2023-03-15 10:00:00")),
    (3, None, 1, 1, ts("2023-03-16 11:00:00"), "paid", "cash", None, ts("2023-03-16 11:00:00")),
    (4, 12, 1, 1, ts("2023-03-20 12:00:00"), "paid", None, None, ts("2023-03-20 12:00:00")),
    (5, 12, 2, 1, ts("2023-03-21 12:00:00"), "void", "card", None, ts("2023-03-21 12:00:00")),
]
LINES = [
    (1, 1, 100, 2, money("10.00"), money("0.00"), ts("2023-03-14 09:00:00")),
    (2, 1, 100, 3, money("10.00"), money("0.10"), ts("2023-03-15 10:00:00")),
    (2, 1, 100, 3, money("10.00"), money("0.10"), ts("2023-03-15 10:00:00")),
    (2, 2, 102, 1, money("900.00"), money("0.00"), ts("2023-03-15 10:00:00")),
    (3, 1, 101, 4, money("10.00"), money("0.00"), ts("2023-03-16 11:00:00")),
    (4, 1, 101, 1, money("10.00"), money("0.00"), ts("2023-03-20 12:00:00")),
    (4, 2, 100, 0, money("10.00"), money("0.00"), ts("2023-03-20 12:00:00")),
    (5, 1, 103, 2, money("900.00"), money("0.00"), ts("2023-03-21 12:00:00")),
    (9, 1, 100, 5, money("10.00"), money("0.00"), ts("2023-03-21 12:00:00")),
]
STOCK = [(1, 101, 3), (2, 100, 1), (1, 100, 50)]


@pytest.fixture(scope="module")
def shop_root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))
    return write_tables(
        spark,
        folder,
        {"shops": SHOPS, "customers": CUSTOMERS, "products": PRODUCTS, "shop_orders": ORDERS,
         "order_lines": LINES, "stock_levels": STOCK},
    )


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_late_refund_removes_order_from_paid(spark, shop_root):
    got = rows(volume.units_per_paid_order(spark, shop_root))
    assert got == [(2, 4), (3, 4), (4, 1)]


def test_redelivered_lines_count_once_and_zero_quantities_drop(spark, shop_root):
    assert rows(volume.units_per_order(spark, shop_root)) == [(1, 2), (2, 4), (3, 4), (4, 1), (5, 2), (9, 5)]


def test_guest_orders_do_not_empty_customers_without_orders(spark, shop_root):
    assert [r.customer_id for r in reports.customers_without_orders(spark, shop_root).collect()] == [11]


def test_not_in_with_a_null_key_differs_from_anti_join(spark, shop_root, tmp_path):
    root = write_tables(
        spark, str(tmp_path),
        {"products": PRODUCTS, "order_lines": LINES + [(7, 1, None, 1, money("1.00"), money("0.00"), ts("2023-01-01 00:00:00"))]},
    )
    assert [r.product_id for r in reports.products_never_ordered(spark, root).collect()] == [104]
    assert reports.products_never_ordered_not_in(spark, root).count() == 0


def test_paid_units_zero_for_products_only_in_unpaid_orders(spark, shop_root):
    got = dict(rows(volume.paid_units_per_product(spark, shop_root)))
    assert got == {100: 3, 101: 5, 102: 1, 103: 0}


def test_category_priciest_keeps_ties_inside_the_category_only(spark, shop_root):
    assert sorted(r.product_id for r in reports.category_priciest(spark, shop_root).collect()) == [102, 103]
    assert [r.product_id for r in reports.category_priciest(spark, shop_root, category="Merch").collect()] == [101]


def test_inventory_risk_pairs_stock_by_shop_and_product(spark, shop_root):
    got = [tuple(r) for r in reports.inventory_risk(spark, shop_root).collect()]
    # shop 1 holds 50 of product 100 (no shortage) but only 3 mugs against 5 sold
    assert got == [(1, 101, "North #1", "Mug", 3, 5, 2), (2, 100, "South #2", "Blend One", 1, 3, 2)]


def test_busiest_weekday_keeps_ties(spark, shop_root):
    got = sorted(r.day_name for r in volume.busiest_weekday(spark, shop_root).collect())
    assert got == ["Monday", "Thursday", "Wednesday"]


EXTRACT = [
    (1, "O-1", "1/3/2023", "4/3/2023", "Std", "C-1", "Ann", "Consumer", "US", "A", "NY", "01", "East", "P-1", "Furniture", "Tables", "Desk", 100.005, 1, 0.0, 10.0),
    (1, "O-1", "1/3/2023", "4/3/2023", "Std", "C-1", "Ann", "Consumer", "US", "A", "NY", "01", "East", "P-1", "Furniture", "Tables", "Desk", 100.005, 1, 0.0, 10.0),
    (2, "O-1", "01-03-2023", "05-03-2023", "Std", "C-1", "Ann", "Consumer", "US", "B", "CA", "02", "West", "P-2", "Tech", "Phones", "Phone", 50.0, 2, 0.5, -5.0),
    (3, "O-2", "1/3/2023", "5/3/2023", "Std", "C-2", "Bea", "Corporate", "US", "B", "CA", "02", "West", "P-2", "Tech", "Phones", "Phone", 0.0, 1, 0.0, 0.0),
    (4, "O-3", "31/2/2023", "", "Std", "C-2", "Bea", "Corporate", "US", "B", "CA", "02", "West", "P-1", "Furniture", "Tables", "Desk", 20.0, 3, 0.2, 2.5),
    (5, "O-4", "2/3/2023", "", "Std", "C-3", "Cat", "Home Office", "US", "C", "TX", None, "South", "P-3", "Furniture", "Chairs", "Chair", 30.0, 1, 0.1, 3.0),
]


@pytest.fixture(scope="module")
def extract_root(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("extract")), {"store_extract": EXTRACT})


def test_shipment_boundary_day_is_on_time(spark, extract_root):
    row = extract.shipment_punctuality(spark, extract_root).collect()[0]
    # O-1 ships after 3 days (earliest dates), O-2 after 4, O-3 and O-4 lack a ship date
    assert (row.on_time_shipments, row.late_shipments) == (1, 1)
    assert extract.late_shipments(spark, extract_root).collect()[0][0] == 1
    share = {r.status: (r.shipments, r.pct) for r in extract.shipment_status_share(spark, extract_root).collect()}
    assert share == {"On Time": (1, 50.0), "Late": (1, 50.0)}


def test_extract_repeats_count_once_and_round_half_up(spark, extract_root):
    got = {r.customer_category: (r.total_sales, r.total_profit) for r in extract.segment_sales_profit(spark, extract_root).collect()}
    assert got == {"Consumer": (150.01, 5.0), "Corporate": (20.0, 2.5), "Home Office": (30.0, 3.0)}


def test_margin_is_a_ratio_of_sums_and_null_on_zero_sales(spark, tmp_path):
    rows_ = [EXTRACT[3]]
    root = write_tables(spark, str(tmp_path), {"store_extract": rows_})
    assert extract.category_margin(spark, root).collect()[0].profit_margin is None


def test_dimension_conflicts_report_moved_customers(spark, extract_root):
    got = [tuple(r) for r in extract.extract_dimension_conflicts(spark, extract_root).collect()]
    assert got == [("C-1", 2, 2)]
