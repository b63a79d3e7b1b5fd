"""Plan shape of every analysis: no Python evaluation and no Cartesian products.

The only nested-loop joins are the broadcast cross joins with one-row
aggregates (totals, counts, maxima).
"""

import importlib
import inspect
import os
import pkgutil
import re

import pytest

import tillroll.plans

WRITERS = {
    "retail_tables_load", "extract_normalize_load", "order_status_upsert", "orders_total_items_backfill",
    "product_last_sold_update", "append_with_defaults", "extract_csv_roundtrip", "register_views",
}


def _analyses():
    for mod in pkgutil.iter_modules(tillroll.plans.__path__):
        module = importlib.import_module(f"tillroll.plans.{mod.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and name not in WRITERS:
                if list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]:
                    yield name, fn


@pytest.mark.parametrize("name,fn", sorted(_analyses()))
def test_plan_shape(spark, data_dir, name, fn):
    df = fn(spark, os.path.join(data_dir, "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    for nested in re.findall(r"BroadcastNestedLoopJoin.*", plan):
        assert "Cross" in nested or "Inner" in nested
