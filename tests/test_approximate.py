"""The approximate distinct count stays within 5% of the exact count per shop."""

import os

import pytest

from tillroll.plans import volume


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approx_buyers_within_five_percent(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    exact = dict(map(tuple, volume.store_unique_buyers(spark, root).collect()))
    approx = dict(map(tuple, volume.store_unique_buyers_approx(spark, root).collect()))
    assert set(exact) == set(approx)
    for shop, n in exact.items():
        assert abs(approx[shop] - n) <= 0.05 * n, (shop, n, approx[shop])
