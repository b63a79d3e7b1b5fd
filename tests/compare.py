"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = (
    "shops", "staff", "products", "stock_levels", "customers", "shop_orders", "order_lines",
    "store_extract", "people", "licences", "gym_members", "gym_checkins", "lead_times",
    "incident_reports", "interviews", "social_checkins",
)


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", float(v), v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan", 0.0, None)
        return ("n", v, None)
    if isinstance(v, bool):
        return ("b", int(v), None)
    if isinstance(v, int):
        return ("n", float(v), Decimal(v))
    if isinstance(v, dt.datetime):
        return ("t", v.isoformat(), None)
    if isinstance(v, dt.date):
        return ("d", v.isoformat(), None)
    if v is None:
        return ("", "", None)
    return ("s", str(v), None)


def _sort_key(row):
    out = []
    for tag, val, _ in row:
        if tag == "n":
            out.append((tag, round(val, 6)))
        else:
            out.append((tag, str(val)))
    return out


def _same(a, b) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "n":
        if a[2] is not None and b[2] is not None:
            return a[2] == b[2]
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    return a[1] == b[1]


def assert_same_result(spark_df, root: str, sql: str, ordered: bool = False):
    names, expected = duckdb_rows(root, sql)
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    actual = [tuple(r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    act = [tuple(_norm(v) for v in r) for r in actual]
    assert len(act) == len(exp), f"{len(act)} rows, expected {len(exp)}"
    if not ordered:
        exp.sort(key=_sort_key)
        act.sort(key=_sort_key)
    for i, (x, y) in enumerate(zip(act, exp)):
        if not all(_same(a, b) for a, b in zip(x, y)):
            raise AssertionError(f"row {i}: {[a[1] for a in x]} != {[b[1] for b in y]}")
