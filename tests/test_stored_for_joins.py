"""Tables loaded in buckets are joined where they lie, and hot customers can be split."""

import os
from contextlib import contextmanager

from tillroll.plans import keys, loads
from tillroll.sources.tables import read_table


def _above(plan: str, scan: str) -> list[str]:
    """The operators above the scan that mentions ``scan``, from the nearest on."""
    lines = plan.splitlines()
    at = next(i for i, line in enumerate(lines) if "FileScan" in line and scan in line)
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    found, level = [], depth(lines[at])
    for line in lines[at::-1]:
        if depth(line) < level:
            level = depth(line)
            found.append(line.strip(" :+-"))
    return found


@contextmanager
def _settings(spark, **values):
    names = {f"spark.sql.{k.replace('__', '.')}": v for k, v in values.items()}
    before = {k: spark.conf.get(k, None) for k in names}
    for key, value in names.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_loading_in_buckets_loads_the_same_rows(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    plain = loads.retail_tables_load(spark, root, str(tmp_path / "a")).collect()
    dealt = loads.retail_tables_load(spark, root, str(tmp_path / "b"), database="bucketed_load_rows", buckets=3).collect()
    assert sorted(plain) == sorted(dealt)
    stored = spark.read.parquet(str(tmp_path / "a" / "tables" / "order_lines"))
    assert stored.exceptAll(read_table(spark, "catalog:bucketed_load_rows", "order_lines")).count() == 0


def test_a_hot_customers_orders_are_split_in_the_fetch(spark, data_dir):
    """With thresholds low enough for the test tables, adaptive execution splits the join."""
    low = dict(
        autoBroadcastJoinThreshold="-1", adaptive__autoBroadcastJoinThreshold="-1",
        adaptive__advisoryPartitionSizeInBytes="20k",
        adaptive__skewJoin__skewedPartitionThresholdInBytes="20k", adaptive__skewJoin__skewedPartitionFactor="1.05",
    )
    with _settings(spark, **low):
        fetched = keys.order_fetch_clean(spark, os.path.join(data_dir, "sf0.1"))
        fetched.collect()
        assert "skew=true" in fetched._jdf.queryExecution().executedPlan().toString()
