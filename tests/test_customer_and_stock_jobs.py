"""Erasure, customer scores, transfers and the revenue bridge on rows worked out by hand."""

from decimal import Decimal

from tillroll.plans import accounts, ledger, planning
from tillroll.sources.tables import Tables, table_path
from tables import money, ts, write_tables


def _customer(customer_id):
    return (customer_id, "Ana", "Lee", "a@example.org", None, "s", "c", "NY", "1", "Consumer", ts("2021-01-01 00:00:00"))


def _order(order_id, customer_id, day, status="paid", store=1):
    return (order_id, customer_id, store, 1, ts(f"{day} 09:00:00"), status, "card", None, ts(f"{day} 09:00:00"))


def _line(order_id, quantity, price="10.00", discount="0.00", product=100):
    return (order_id, 1, product, quantity, money(price), money(discount), ts("2023-03-14 10:00:00"))


def test_erased_customers_leave_every_other_row_as_it_was(spark, tmp_path):
    customers = [_customer(1), _customer(1), _customer(2), _customer(3)]
    orders = [_order(1, 1, "2023-03-01"), _order(1, 1, "2023-03-01"), _order(2, 3, "2023-03-02"), _order(3, None, "2023-03-03")]
    root = write_tables(spark, str(tmp_path), {"customers": customers, "shop_orders": orders})
    assert {tuple(r) for r in accounts.erase_customers(spark, root, [1, 99]).collect()} == {("customers", 4, 2, 0), ("shop_orders", 4, 0, 2)}
    t = Tables(spark, root)
    assert sorted(map(tuple, t.customers.collect())) == customers[2:]
    guest = (1, None, *orders[0][2:])
    assert sorted(map(tuple, t.shop_orders.collect()), key=str) == sorted([guest, guest, *orders[2:]], key=str)
    assert not (tmp_path / "erasing").exists()
    assert {tuple(r)[2:] for r in accounts.erase_customers(spark, root, [1, 99]).collect()} == {(0, 0)}


def test_a_stopped_erasure_is_completed_by_the_next(spark, tmp_path):
    root = write_tables(spark, str(tmp_path), {"customers": [], "shop_orders": [_order(1, 1, "2023-03-01")]})
    # the new tables stand beside, but the customers were already emptied when the run stopped
    write_tables(spark, f"{root}/erasing", {"customers": [_customer(2)], "shop_orders": [_order(1, None, "2023-03-01")]})
    (tmp_path / "customers.parquet" / "_SUCCESS").unlink()
    accounts.erase_customers(spark, root, [1])
    assert [r.customer_id for r in spark.read.parquet(table_path(root, "customers")).collect()] == [2]
    assert [r.customer_id for r in spark.read.parquet(table_path(root, "shop_orders")).collect()] == [None]


def test_equal_customers_score_the_same(spark, tmp_path):
    orders = [_order(i, i, f"2023-03-{10 + i // 2}") for i in range(10)] + [_order(20, 9, "2023-01-01"), _order(21, None, "2023-05-01")]
    lines = [_line(i, 5 if i < 8 else 1) for i in range(9)]
    root = write_tables(spark, str(tmp_path), {"shop_orders": orders, "order_lines": lines})
    found = {r.customer_id: (r.recency_score, r.frequency_score, r.monetary_score) for r in accounts.customer_rfm(spark, root).collect()}
    # two customers a day; only 9 bought twice; 9 spent nothing and 8 little
    assert found == {i: (1 + i // 2, 5 if i == 9 else 1, 1 if i > 7 else 2) for i in range(10)}


def test_surpluses_fill_shortages_largest_first(spark, tmp_path):
    orders = [_order(i, None, "2023-03-14", store=i) for i in (4, 5)]
    stock = [(1, 100, 7), (2, 100, 7), (3, 100, 2), (4, 100, -3), (5, 100, 1), (1, 101, 5)]
    root = write_tables(spark, str(tmp_path), {"shop_orders": orders, "order_lines": [_line(4, 9), _line(5, 4)], "stock_levels": stock})
    # shop 4 lacks 9 and shop 5 lacks 3
    assert sorted(map(tuple, planning.stock_transfer_plan(spark, root).collect())) == [(100, 1, 4, 7), (100, 2, 4, 2), (100, 2, 5, 3)]


def test_the_bridge_adds_up(spark, tmp_path):
    orders = [_order(1, None, "2023-03-01"), _order(2, None, "2023-03-31", "refunded"), _order(3, None, "2023-03-02", "void")]
    lines = [_line(1, 2, "9.00", "0.50"), _line(2, 1, "10.00", "0.10"), _line(3, 5)]
    root = write_tables(spark, str(tmp_path), {
        "shop_orders": orders, "order_lines": lines, "products": [(100, "Tea", "b", "Drinks", "s", None, money("11.00"))],
    })
    row = ledger.revenue_bridge(spark, root).collect()
    assert [tuple(r)[2:] for r in row] == [tuple(map(Decimal, ("33", "-5", "-10", "-9", "9")))]
