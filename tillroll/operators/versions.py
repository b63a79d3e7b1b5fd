"""Versioned rows: keep the latest version of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_version(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """One row per key: the row with the greatest ``version``.

    Rows that share key and version are copies, so any of them may be kept.
    The plan is one shuffle on the key; Spark limits each key to one row on
    the map side before the shuffle (a partial window group limit).
    """
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return df.withColumn("_version_rank", F.row_number().over(w)).filter(
        F.col("_version_rank") == 1
    ).drop("_version_rank")
