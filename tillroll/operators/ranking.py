"""Rankings: top rows per group, ties-kept maxima and global numbering.

A window with ORDER BY but no PARTITION BY runs in a single task.  The global
numbering here deals rows out by ranges of the ordering, numbers each partition's
rows in parallel and adds the row count of all earlier partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.storage import work_area


def first_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Exactly one row per group: the first by ``order`` (end it with a unique key)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_group_rank", F.row_number().over(w)).filter(
        F.col("_group_rank") == 1
    ).drop("_group_rank")


def ties_at_max(df: DataFrame, value: str, group: Sequence[str] = ()) -> DataFrame:
    """All rows whose ``value`` equals the maximum of their group (or of all rows).

    The maxima are aggregated first (map-side partial aggregation), then
    joined back: a one-row maximum is broadcast, per-group maxima join on the
    group key.
    """
    if not group:
        top = df.agg(F.max(value).alias("_max_value"))
        return df.join(F.broadcast(top), F.col(value) == F.col("_max_value")).drop("_max_value")
    top = df.groupBy(*group).agg(F.max(value).alias("_max_value"))
    return (
        df.join(top, list(group))
        .filter(F.col(value) == F.col("_max_value"))
        .drop("_max_value")
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows by ``order``; Spark keeps a k-row heap per partition."""
    return df.orderBy(*order).limit(k)


def consecutive_ids(
    df: DataFrame,
    order: Sequence[str],
    out: str,
    descending: Sequence[bool] | None = None,
    start: int = 1,
) -> DataFrame:
    """Number rows start, start+1, ... with no gaps in the order of ``order``.

    ``order`` must be unique per row (end it with a key).  Rows are dealt out by ranges
    of the full ordering and checkpointed with their partition's number, so counting
    the partitions and numbering the rows see the same ones.
    """
    work_area(df.sparkSession)
    desc = list(descending) if descending is not None else [False] * len(order)
    by = [F.col(c).desc() if d else F.col(c).asc() for c, d in zip(order, desc)]
    dealt = df.repartitionByRange(*by).withColumn("_part", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("_part").count().select(
        "_part", (F.coalesce(F.sum("count").over(before), F.lit(0)) + (start - 1)).alias("_offset")
    )
    within = Window.partitionBy("_part").orderBy(*by)
    # one offset per partition, small enough to send to all
    return (
        dealt.withColumn("_place", F.row_number().over(within))
        .join(F.broadcast(offsets), "_part")
        .withColumn(out, (F.col("_place") + F.col("_offset")).cast("long"))
        .drop("_part", "_place", "_offset")
    )


def rows_below(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add how many rows have a smaller ``value``.

    Rows are counted per distinct value first.  Each partition of a range of values is then summed
    up in parallel and adds the rows of all earlier partitions."""
    work_area(df.sparkSession)
    counted = df.groupBy(value).agg(F.count("*").alias("_rows"))
    dealt = counted.repartitionByRange(value).withColumn("_part", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("_part").agg(F.sum("_rows").alias("_sum")).select(
        "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy("_part").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    # one offset per partition, small enough to send to all
    below = dealt.join(F.broadcast(offsets), "_part").select(
        value, (F.sum("_rows").over(within) - F.col("_rows") + F.col("_offset")).alias(out)
    )
    return df.join(below, value)


def dense_rank_global(
    df: DataFrame, value: str, out: str, descending: bool = True
) -> DataFrame:
    """Dense rank of ``value`` over all rows (equal values, equal rank; no gaps).

    Distinct values are numbered with :func:`consecutive_ids` and joined back,
    so a value shared by many rows is numbered once.
    """
    values = df.select(value).filter(F.col(value).isNotNull()).distinct()
    ranked = consecutive_ids(values, [value], out, descending=[descending])
    return df.join(ranked, value, "left").withColumn(out, F.col(out).cast("int"))


def with_share_of_total(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``value`` / sum of ``value`` over all rows as a double.

    The total is a one-row aggregate broadcast to every partition, avoiding
    an unpartitioned window.
    """
    total = df.agg(F.sum(value).alias("_total_value"))
    return (
        df.crossJoin(F.broadcast(total))
        .withColumn(
            out, F.try_divide(F.col(value).cast("double"), F.col("_total_value").cast("double"))
        )
        .drop("_total_value")
    )
