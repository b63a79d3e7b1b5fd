"""Profiles that confirm a load: row counts, column fill, repeated rows, value mixes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.profile import (
    column_counts,
    duplicate_counts,
    missing_counts,
    numeric_spread,
    value_frequencies,
)
from tillroll.sources.tables import TABLE_NAMES, Tables


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def profile_tables(
    spark: SparkSession, root: str, tables: Sequence[str] = TABLE_NAMES
) -> DataFrame:
    """Every table with its stored row count."""
    t = Tables(spark, root)
    return _union(
        [t.read(n).agg(F.count("*").alias("n_rows")).select(F.lit(n.lower()).alias("table_name"), "n_rows")
         for n in tables]
    )


def profile_columns(
    spark: SparkSession, root: str, tables: Sequence[str] = TABLE_NAMES
) -> DataFrame:
    """Per table and column: position, type, present and missing counts."""
    t = Tables(spark, root)
    return _union(
        [column_counts(t.read(n)).select(F.lit(n).alias("table_name"), "*") for n in tables]
    ).select("table_name", "column_name", "ordinal", "data_type", "n_non_null", "n_null")


def numeric_column_spread(
    spark: SparkSession, root: str, tables: Sequence[str] = TABLE_NAMES
) -> DataFrame:
    """Least value, quartiles and greatest value of every numeric column, to spot outliers and wrong units."""
    t = Tables(spark, root)
    return _union([numeric_spread(t.read(n)).select(F.lit(n).alias("table_name"), "*") for n in tables])


def profile_duplicates(
    spark: SparkSession, root: str, tables: Sequence[str] = TABLE_NAMES
) -> DataFrame:
    """Per table: groups of identical rows and the rows repeating an earlier one."""
    t = Tables(spark, root)
    return _union(
        [duplicate_counts(t.read(n)).select(F.lit(n).alias("table_name"), "*") for n in tables]
    )


def profile_extract_missing(spark: SparkSession, root: str) -> DataFrame:
    """Per extract column: nulls, blank text and NaN floats."""
    t = Tables(spark, root)
    return missing_counts(t.store_extract)


EXTRACT_CODED_COLUMNS = ("segment", "ship_mode", "region", "category", "sub_category", "country")


def profile_extract_values(
    spark: SparkSession, root: str, columns: Sequence[str] = EXTRACT_CODED_COLUMNS
) -> DataFrame:
    """Distinct values of the extract's coded columns with their row counts, null included."""
    t = Tables(spark, root)
    return value_frequencies(t.store_extract, columns)
