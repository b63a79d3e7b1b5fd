"""Results do not depend on the session time zone: timestamps carry no zone."""

import os

import pytest

from tillroll.plans import volume

QUERIES = [ volume.orders_by_hour, volume.busiest_weekday,
           volume.orders_per_day]


@pytest.mark.parametrize("fn", QUERIES, ids=lambda f: f.__name__)
def test_same_result_in_another_session_zone(spark, data_dir, fn):
    root = os.path.join(data_dir, "sf0.01")
    base = sorted(map(tuple, fn(spark, root).collect()), key=str)
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        other = sorted(map(tuple, fn(spark, root).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == base and base
