"""Answers from sketches stay within their stated error of the exact ones."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tillroll.plans import profiling, volume
from tillroll.plans.retail import paid_orders
from tillroll.sources.tables import Tables, columns_of, schema_of, table_path
from tables import ts


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_buyer_reach_is_within_five_percent(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    buyers = paid_orders(Tables(spark, root)).where("customer_id IS NOT NULL").select(
        "store_id", "customer_id", F.trunc(F.to_date("order_datetime"), "month").alias("month")
    )
    seen, exact = {}, {}
    for store, month, customer in sorted((r.store_id, r.month, r.customer_id) for r in buyers.distinct().collect()):
        known = seen.setdefault(store, set())
        row = exact.setdefault((store, month), [0, 0, 0])
        row[0] += 1
        row[1] += customer not in known
        known.add(customer)
        row[2] = len(known)
    found = {(r.store_id, r.month): (r.buyers, r.new_buyers) for r in volume.store_buyer_reach(spark, root).collect()}
    assert set(found) == set(exact)
    for key, (n, new, all_so_far) in exact.items():
        assert abs(found[key][0] - n) <= max(1, 0.05 * n)
        assert 0 <= found[key][1] and abs(found[key][1] - new) <= max(1, 0.05 * all_so_far)


def test_any_period_is_read_from_the_daily_sketches(spark):
    rows = [
        (i, customer, 1, 1, ts(f"{day} 10:00:00"), "paid", None, None, ts(f"{day} 10:00:00"))
        for i, (customer, day) in enumerate([(1, "2023-01-01"), (1, "2023-01-01"), (2, "2023-01-31"), (None, "2023-02-01"), (1, "2023-04-01"), (3, "2023-04-01")])
    ]
    days = volume.buyers_by_day(spark.createDataFrame(rows, schema_of("shop_orders")))
    assert days.count() == 3
    quarters = volume.reach_by_period(days, F.quarter("day"))
    assert sorted(map(tuple, quarters.collect())) == [(1, 1, 2, 2), (1, 2, 2, 1)]


def test_quartiles_are_within_one_percent_of_their_ranks(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    found = {(r.table_name, r.column_name): r for r in profiling.numeric_column_spread(spark, root).collect()}
    numeric = {
        (table, column) for table in profiling.TABLE_NAMES for column, kind in columns_of(table)
        if kind.startswith(("int", "bigint", "double", "decimal"))
    }
    assert set(found) == numeric
    for (table, column), row in found.items():
        values = f"(SELECT CAST({column} AS DOUBLE) AS v FROM '{table_path(root, table)}' WHERE {column} IS NOT NULL)"
        marks = ", ".join(f"avg(CAST(v < {v!r} AS INT)), avg(CAST(v <= {v!r} AS INT))" for v in row[4:7])
        n, low, high, *shares = duckdb.sql(f"SELECT count(*), min(v), max(v), {marks} FROM {values}").fetchall()[0]
        assert (row.n_values, row.min_value, row.max_value) == (n, low, high)
        assert row.min_value <= row.lower_quartile <= row.median <= row.upper_quartile <= row.max_value
        for p, below, up_to in zip((0.25, 0.5, 0.75), shares[::2], shares[1::2]):
            assert below <= p + 0.01 and up_to >= p - 0.01, (table, column, p)


def test_spread_of_columns_without_values(spark):
    from tillroll.operators.profile import numeric_spread

    df = spark.createDataFrame([(None, float("nan"), "x"), (None, 2.5, "y")], "a int, b double, c string")
    assert sorted(map(tuple, numeric_spread(df).collect())) == [("a", 0, *[None] * 5), ("b", 1, *[2.5] * 5)]
    assert numeric_spread(df.select("c")).count() == 0
