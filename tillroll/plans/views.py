"""Name the typed tables and the reusable views for SQL users.

After ``register_views(spark, root)`` every table is a temporary view under
its own name, as are ``paid_order_lines`` and ``store_payment_revenue``, so
questions can also be asked as ``spark.sql("SELECT ... FROM paid_order_lines")``
or with named parameters: ``spark.sql(text, args={"city": "Bellmont"})``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillroll.plans import trends
from tillroll.sources.tables import TABLE_NAMES, read_table

REUSABLE_VIEWS = {
    "paid_order_lines": trends.paid_order_lines,
    "store_payment_revenue": trends.store_payment_revenue,
}


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Register the tables under ``root`` and the reusable views; returns their names."""
    for name in TABLE_NAMES:
        read_table(spark, root, name).createOrReplaceTempView(name)
    for name, job in REUSABLE_VIEWS.items():
        job(spark, root).createOrReplaceTempView(name)
    return [*TABLE_NAMES, *REUSABLE_VIEWS]
