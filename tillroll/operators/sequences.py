"""Previous-row lookups per entity that stay parallel for hot entities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_in_sequence(
    df: DataFrame,
    entity: str,
    order: Sequence[str],
    bucket: Column,
    carry: Sequence[str],
) -> DataFrame:
    """Add ``prev_<c>`` for each ``carry`` column: the entity's previous row by ``order``.

    A window partitioned only by entity sends all rows of a busy entity to
    one task.  Rows are instead windowed per (entity, bucket), where
    ``bucket`` is a coarse, order-compatible value such as the calendar date;
    the first row of a bucket takes the last row of the entity's previous
    non-empty bucket, found on a table with one row per (entity, bucket).
    ``order`` must end with a unique key.
    """
    keyed = df.withColumn("_bucket", bucket)
    fields = list(dict.fromkeys([*order, *carry]))
    packed = F.struct(*[F.col(c) for c in fields])
    in_bucket = Window.partitionBy(entity, "_bucket").orderBy(*order)
    with_prev = keyed.withColumn("_prev", F.lag(packed).over(in_bucket))
    last_of_bucket = keyed.groupBy(entity, "_bucket").agg(F.max(packed).alias("_last"))
    across = Window.partitionBy(entity).orderBy("_bucket")
    bucket_prev = last_of_bucket.withColumn("_bucket_prev", F.lag("_last").over(across)).select(
        entity, "_bucket", "_bucket_prev"
    )
    joined = with_prev.join(bucket_prev, [entity, "_bucket"])
    prev = F.coalesce(F.col("_prev"), F.col("_bucket_prev"))
    for c in carry:
        joined = joined.withColumn(f"prev_{c}", prev[c])
    return joined.drop("_bucket", "_prev", "_bucket_prev")
