"""Key and rule checks that return the offending rows.

Constraints a database would enforce per row are checked here as whole-table
jobs, so a load can report and quarantine what breaks them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one stored row, plus null keys.

    One row per non-null key value stored more than once, and one row per
    distinct stored row with a null key part; ``n_rows`` counts the stored
    rows carrying that key (for a null key, the stored rows equal to it).
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    full = df.filter(~any_null).groupBy(*keys).agg(F.count("*").alias("n_rows")).filter(
        F.col("n_rows") > 1
    )
    nulls = (
        df.filter(any_null)
        .groupBy(*df.columns)
        .agg(F.count("*").alias("n_rows"))
        .select(*keys, "n_rows")
    )
    return full.unionByName(nulls)


def shared_values(df: DataFrame, owner: str, value: Column, name: str) -> DataFrame:
    """Values held by two or more distinct owners; nulls are ignored."""
    return (
        df.select(F.col(owner), value.alias(name))
        .filter(F.col(name).isNotNull())
        .distinct()
        .groupBy(name)
        .agg(F.count("*").alias("n_owners"))
        .filter(F.col("n_owners") > 1)
    )


def missing_values(df: DataFrame, key: str, required: Sequence[str]) -> DataFrame:
    """One row per (key, column) where a required column is null."""
    stacked = df.select(
        key,
        F.explode(
            F.array(
                *[F.when(F.col(c).isNull(), F.lit(c.lower())) for c in required]
            )
        ).alias("column_name"),
    )
    return stacked.filter(F.col("column_name").isNotNull()).distinct()


def orphans(
    child: DataFrame, child_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Non-null child key values absent from the parent, with the child rows per value.

    Child rows are counted per value first (partial aggregation collapses a
    hot value), then anti-joined with the parent's distinct keys.
    """
    counts = (
        child.filter(F.col(child_key).isNotNull())
        .groupBy(F.col(child_key).alias("key_value"))
        .agg(F.count("*").alias("n_rows"))
    )
    keys = parent.select(F.col(parent_key).alias("key_value")).filter(
        F.col("key_value").isNotNull()
    ).distinct()
    return counts.join(keys, "key_value", "left_anti")


def outside_values(df: DataFrame, col: str, allowed: Sequence[str]) -> DataFrame:
    """Rows whose non-null ``col`` is not one of ``allowed`` (exact match)."""
    return df.filter(F.col(col).isNotNull() & ~F.col(col).isin(list(allowed)))


def too_long(df: DataFrame, col: str, width: int) -> DataFrame:
    """Rows whose text is longer than ``width`` characters (blanks count)."""
    return df.filter(F.char_length(F.col(col)) > width)


def decimal_overflow(df: DataFrame, col: str, precision: int, scale: int) -> DataFrame:
    """Rows whose value does not fit DECIMAL(precision, scale)."""
    return df.filter(
        F.col(col).isNotNull() & F.col(col).try_cast(f"decimal({precision},{scale})").isNull()
    )
