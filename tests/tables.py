"""Write small invented tables with the declared schemas to a scratch folder."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillroll.sources.tables import SCHEMAS, schema_of, table_path


def write_tables(spark, folder: str, rows: dict[str, list[tuple]]) -> str:
    for name, data in rows.items():
        spark.createDataFrame(data, schema_of(name)).write.mode("overwrite").parquet(
            table_path(folder, name)
        )
    for name in SCHEMAS:
        if name not in rows:
            spark.createDataFrame([], schema_of(name)).write.mode("overwrite").parquet(
                table_path(folder, name)
            )
    return folder


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def money(text: str) -> Decimal:
    return Decimal(text)
