"""Profiling a loaded table: counts, missing values, repeats and value frequencies.

Each profile is a single aggregation pass over the table (one job), and the
per-column results are unpivoted into rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

SPREAD = (
    "column_name STRING, n_values BIGINT, min_value DOUBLE, lower_quartile DOUBLE, median DOUBLE, "
    "upper_quartile DOUBLE, max_value DOUBLE"
)


def column_counts(df: DataFrame) -> DataFrame:
    """Per column: position, Spark SQL type name, present and missing counts."""
    fields = df.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        aggs.append(F.count(F.col(f"`{f.name}`")).alias(f"nn_{i}"))
    aggs.append(F.count("*").alias("_rows"))
    row = df.agg(*aggs)
    stacked = row.select(
        F.col("_rows"),
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        F.lit(i + 1).alias("ordinal"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f"nn_{i}").alias("n_non_null"),
                    )
                    for i, f in enumerate(fields)
                ]
            )
        ).alias("c"),
    )
    return stacked.select(
        "c.column_name",
        "c.ordinal",
        "c.data_type",
        "c.n_non_null",
        (F.col("_rows") - F.col("c.n_non_null")).alias("n_null"),
    )


def missing_counts(df: DataFrame) -> DataFrame:
    """Per column: nulls, blank text (empty after trimming) and NaN floats."""
    fields = df.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"null_{i}"))
        if isinstance(f.dataType, StringType):
            aggs.append(F.count_if(c.isNotNull() & (F.trim(c) == "")).alias(f"blank_{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"blank_{i}"))
        if isinstance(f.dataType, (DoubleType, FloatType)):
            aggs.append(F.count_if(F.isnan(c)).alias(f"nan_{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"nan_{i}"))
    row = df.agg(*aggs)
    return row.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        F.col(f"null_{i}").alias("n_null"),
                        F.col(f"blank_{i}").alias("n_blank"),
                        F.col(f"nan_{i}").alias("n_nan"),
                    )
                    for i, f in enumerate(fields)
                ]
            )
        ).alias("c")
    ).select("c.*")


QUARTILES = {"lower_quartile": 0.25, "median": 0.5, "upper_quartile": 0.75}
# Ranks read from a sketch of this size are off by about 0.3 % of the values.
SKETCH_SIZE = 1024


def numeric_spread(df: DataFrame) -> DataFrame:
    """Per numeric column: its number of values (neither null nor NaN), the least, the quartiles and the greatest.

    One pass keeps a small quantile sketch per column, so nothing is sorted or shuffled but the sketches."""
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    if not names:
        return df.sparkSession.createDataFrame([], SPREAD)
    aggregates = []
    for i, name in enumerate(names):
        value = F.col(f"`{name}`").cast("double")
        value = F.when(~F.isnan(value), value)
        aggregates += [
            F.count(value).alias(f"n_{i}"), F.min(value).alias(f"min_{i}"), F.max(value).alias(f"max_{i}"),
            F.kll_sketch_agg_double(value, F.lit(SKETCH_SIZE)).alias(f"sketch_{i}"),
        ]

    def spread(i: int, name: str) -> Column:
        quartiles = [
            F.when(F.col(f"n_{i}") > 0, F.kll_sketch_get_quantile_double(f"sketch_{i}", F.lit(p))).alias(q)
            for q, p in QUARTILES.items()
        ]
        return F.struct(
            F.lit(name).alias("column_name"), F.col(f"n_{i}").alias("n_values"), F.col(f"min_{i}").alias("min_value"),
            *quartiles, F.col(f"max_{i}").alias("max_value"),
        )

    return df.agg(*aggregates).select(F.inline(F.array(*[spread(i, name) for i, name in enumerate(names)])))


def duplicate_counts(df: DataFrame) -> DataFrame:
    """Groups of identical rows (nulls equal) and the rows beyond the first of each."""
    groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count("*").alias("_n"))
    return groups.agg(
        F.count("*").alias("n_distinct"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("n_duplicates"),
    )


def value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, n_rows) for every value of the given columns, null included.

    The columns are stacked into one (name, value) pair per row and counted
    in one aggregation.
    """
    stacked = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                    for c in columns
                ]
            )
        ).alias("p")
    ).select("p.*")
    return stacked.groupBy("column_name", "value").agg(F.count("*").alias("n_rows"))
