"""Shared gym time and shared baskets on rows worked out by hand, and how much they make on the way."""

from tillroll.plans import planning
from tables import money, ts, write_tables


def _plan(result) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


def test_pairs_are_made_in_a_set_number_of_partitions(spark, tmp_path):
    def order(order_id, status="paid"):
        at = ts("2023-03-01 09:00:00")
        return (order_id, None, 1, 1, at, status, "card", None, at)

    def line(order_id, line_no, product, quantity=1):
        return (order_id, line_no, product, quantity, money("10.00"), money("0.00"), ts("2023-03-01 10:00:00"))

    lines = [
        line(1, 1, 30), line(1, 2, 10), line(1, 3, 20), line(1, 3, 20), line(1, 4, 10),
        line(2, 1, 10), line(2, 2, 20), line(2, 3, 30, quantity=0), line(3, 1, 10), line(4, 1, 10), line(4, 2, 20),
    ]
    root = write_tables(spark, str(tmp_path), {"shop_orders": [order(1), order(2), order(3), order(4, "void")], "order_lines": lines})
    result = planning.products_bought_together(spark, root)
    assert {tuple(r) for r in result.collect()} == {(10, 20, 2, 3, 2, 1.0), (10, 30, 1, 3, 1, 1.0), (20, 30, 1, 2, 1, 1.5)}
    assert "REPARTITION_BY_NUM" in _plan(result)
