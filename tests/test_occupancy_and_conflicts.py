"""Gym occupancy and conflicting references on rows worked out by hand."""

from tillroll.plans import loads
from tables import write_tables


def _line(row_id, **changed):
    line = dict(
        row_id=row_id, order_ref="O-1", order_date="1/3/2023", ship_date="3/3/2023", ship_mode="Std", customer_ref="C-1",
        customer_name="Ana", segment="Consumer", country="US", city="Salem", state="OR", postal_code=None, region="West",
        product_ref="P-1", category="Tech", sub_category="Phones", product_name="Phone", sales=1.0, quantity=1,
        discount=0.0, profit=0.5,
    )
    return tuple((line | changed).values())


def test_a_load_reports_one_conflict_of_each_kind(spark, tmp_path):
    lines = [
        _line(1), _line(1), _line(2, order_date="01-03-2023", ship_date="31/2/2023"), _line(3, product_name="phone"),
        _line(4, order_ref="O-2", postal_code="97301"), _line(5, order_ref="O-3", customer_ref="C-2", product_ref="P-2"),
    ]
    root = write_tables(spark, str(tmp_path / "in"), {"store_extract": lines})
    loads.extract_normalize_load(spark, root, str(tmp_path / "out"))
    found = spark.read.parquet(str(tmp_path / "out" / "conflicts")).collect()
    assert sorted((r.kind, r.ref, r.attribute, r.n_values, r.n_rows) for r in found) == [
        ("customer", "C-1", "postal_code", 2, 4), ("order", "O-1", "ship_date", 2, 3), ("product", "P-1", "product_name", 2, 4),
    ]
