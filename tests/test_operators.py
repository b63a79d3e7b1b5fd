"""Operators against brute-force versions on small invented rows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators.hierarchy import chain_tops
from tillroll.operators.integrity import repeated_keys
from tillroll.operators.ranking import consecutive_ids, dense_rank_global, ties_at_max
from tillroll.operators.sequences import previous_in_sequence
from tillroll.operators.versions import latest_version


def test_consecutive_ids_over_many_buckets_match_row_number(spark):
    rng = random.Random(3)
    # one hot value holds a third of the rows
    rows = [(i, 5 if i % 3 == 0 else rng.randint(0, 40)) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, v int")
    got = consecutive_ids(df, ["v", "id"], "n")
    expected = sorted(rows, key=lambda r: (r[1], r[0]))
    want = {r[0]: i + 1 for i, r in enumerate(expected)}
    assert {r.id: r.n for r in got.collect()} == want


def test_consecutive_ids_descending_and_offset(spark):
    df = spark.createDataFrame([(i, i % 7) for i in range(50)], "id long, v int")
    got = consecutive_ids(df, ["v", "id"], "n", descending=[True, False], start=10)
    expected = sorted([(i, i % 7) for i in range(50)], key=lambda r: (-r[1], r[0]))
    assert {r.id: r.n for r in got.collect()} == {r[0]: i + 10 for i, r in enumerate(expected)}


def test_dense_rank_global_matches_window(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice([10, 10, 10, 20, 30, 40, 50, 60, 70])) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, v int")
    got = dense_rank_global(df, "v", "r", descending=True)
    want = df.withColumn("r", F.dense_rank().over(Window.orderBy(F.col("v").desc())))
    assert sorted(map(tuple, got.select("id", "r").collect())) == sorted(
        map(tuple, want.select("id", "r").collect())
    )


def test_previous_in_sequence_matches_lag(spark):
    rng = random.Random(2)
    rows = [(("hot" if i % 2 else f"c{i % 9}"), rng.randint(0, 20), rng.randint(0, 5), i) for i in range(400)]
    df = spark.createDataFrame(rows, "who string, day int, t int, id long")
    got = previous_in_sequence(df, "who", ["day", "t", "id"], F.col("day"), ["id"])
    w = Window.partitionBy("who").orderBy("day", "t", "id")
    want = df.withColumn("prev_id", F.lag("id").over(w))
    assert sorted(map(tuple, got.select("id", "prev_id").collect()), key=str) == sorted(
        map(tuple, want.select("id", "prev_id").collect()), key=str
    )


def test_chain_tops_with_loop_unknown_parent_and_top(spark):
    edges = spark.createDataFrame(
        [(1, None), (2, 1), (3, 2), (4, 3), (5, 4), (6, 99), (7, 6), (8, 9), (9, 8), (10, 8)],
        "node int, parent int",
    )
    got = {r.node: (r.top, r.depth) for r in chain_tops(edges, "node", "parent").collect()}
    assert got == {
        1: (1, 0), 2: (1, 1), 3: (1, 2), 4: (1, 3), 5: (1, 4),
        6: (6, 0), 7: (6, 1),
        8: (None, None), 9: (None, None), 10: (None, None),
    }


def test_ties_at_max_keeps_all_tied_rows(spark):
    df = spark.createDataFrame([("a", 3), ("b", 5), ("c", 5), ("d", None)], "k string, v int")
    assert sorted(r.k for r in ties_at_max(df, "v").collect()) == ["b", "c"]
    g = spark.createDataFrame([("x", 1, 2), ("x", 2, 2), ("y", 3, 1)], "g string, k int, v int")
    assert sorted(r.k for r in ties_at_max(g, "v", ["g"]).collect()) == [1, 2, 3]


def test_repeated_keys_counts_copies_and_null_keys(spark):
    df = spark.createDataFrame(
        [(1, 1, "x"), (1, 1, "x"), (1, 2, "y"), (None, 1, "z"), (None, 1, "z"), (2, None, "w")],
        "order_id long, line_no int, v string",
    )
    got = sorted(map(tuple, repeated_keys(df, ["order_id", "line_no"]).collect()), key=str)
    assert got == sorted([(1, 1, 2), (None, 1, 2), (2, None, 1)], key=str)


def test_latest_version_picks_greatest_version_whatever_the_order(spark):
    df = spark.createDataFrame(
        [(1, 3, "refunded"), (1, 1, "paid"), (2, 1, "void"), (1, 2, "paid")], "k int, v int, s string"
    )
    assert sorted(map(tuple, latest_version(df, ["k"], "v").collect())) == [(1, 3, "refunded"), (2, 1, "void")]
