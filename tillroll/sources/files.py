"""Sinks and file formats: Parquet tables, versioned tables and headed CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillroll.sources.storage import path_exists, write_new_text


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the dataset at ``path`` (rerunning a stopped write starts it over)."""
    df.write.mode("overwrite").parquet(path)


CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    # timestamps keep their microseconds (the default text has milliseconds)
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    # blanks around a value are data (the writer trims them by default)
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, encoding: str = "UTF-8") -> None:
    """Headed CSV: fields with quotes, separators or line breaks are quoted with inner
    quotes doubled; null is an empty unquoted field, empty text a quoted empty field.
    No index column is written."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("emptyValue", '""').option(
        "encoding", encoding
    ).csv(path)


# The CSV reader turns a quoted empty field into null, like an unquoted one.
# Quoted empty fields are read as this marker instead and mapped back to
# empty text, so empty text and null survive a round trip as they were.
_EMPTY_MARK = "\u0000\u0001empty\u0001\u0000"


def read_csv(spark: SparkSession, path: str, schema: str, encoding: str = "UTF-8") -> DataFrame:
    """Read headed CSV written by :func:`write_csv` with a declared schema (never inferred)."""
    df = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("emptyValue", _EMPTY_MARK)
        .option("encoding", encoding)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return df.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


class VersionedTable:
    """A table stored as numbered, immutable versions under one folder.

    A version is written to ``v=<n>`` and becomes visible only when its commit
    marker ``_commits/<n>`` is published (written once, by rename).  Readers
    see the highest committed version, so a writer stopped mid-write leaves
    the table as it was, and writing a version that is already committed is
    skipped, which makes replays of the same step idempotent.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def _version_path(self, n: int) -> str:
        return f"{self.base}/v={n:010d}"

    def _marker(self, n: int) -> str:
        return f"{self.base}/_commits/{n:010d}"

    def committed(self) -> list[int]:
        names = []
        folder = f"{self.base}/_commits"
        if path_exists(self.spark, folder):
            fs_folder = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            fs = fs_folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
            for status in fs.listStatus(fs_folder):
                name = status.getPath().getName()
                if name.isdigit():
                    names.append(int(name))
        return sorted(names)

    def latest_version(self) -> int | None:
        done = self.committed()
        return done[-1] if done else None

    def read(self) -> DataFrame | None:
        n = self.latest_version()
        return None if n is None else self.spark.read.parquet(self._version_path(n))

    def write(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as ``version`` (default: next) and commit it; returns the version."""
        n = version if version is not None else (self.latest_version() or 0) + 1
        if n in self.committed():
            return n
        df.write.mode("overwrite").parquet(self._version_path(n))
        write_new_text(self.spark, self._marker(n), self._version_path(n))
        return n


def read_csv_with_null_text(
    spark: SparkSession, path: str, schema: str, null_text: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Read headed CSV in which ``null_text`` stands for null in columns of every type.

    Empty fields are empty text, and null in columns of other types.  A value that
    doesn't fit its declared type stops the read."""
    fields = StructType.fromDDL(schema).fields
    texts = (
        spark.read.schema(StructType([StructField(f.name, StringType()) for f in fields]))
        .options(**CSV_OPTIONS)
        .option("emptyValue", "")
        .option("encoding", encoding)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )

    def typed(field: StructField):
        text = F.coalesce(F.col(field.name), F.lit(""))
        if not isinstance(field.dataType, StringType):
            text = F.nullif(text, F.lit(""))
        return F.nullif(text, F.lit(null_text)).cast(field.dataType).alias(field.name)

    return texts.select(*[typed(f) for f in fields])


def load_csv_folder(
    spark: SparkSession,
    folder: str,
    target: str,
    schemas: dict[str, str],
    encoding: str = "UTF-8",
    null_text: str | None = None,
) -> list[str]:
    """Turn a folder of headed CSV extracts into the Parquet layout the jobs read
    (``<target>/<table>.parquet``), replacing the tables of an earlier load.

    A table is a file or folder of part files named ``<table>.csv`` or ``<table>``.  It is
    read with its declared schema, never inferred, so identifiers keep leading zeros
    and money stays decimal.  ``null_text``, such as NULL, is what stands for null;
    without it, an unquoted empty field does.  Returns the tables written.
    """
    for name, schema in schemas.items():
        path = f"{folder}/{name}.csv"
        if not path_exists(spark, path):
            path = f"{folder}/{name}"
        if null_text is None:
            rows = read_csv(spark, path, schema, encoding)
        else:
            rows = read_csv_with_null_text(spark, path, schema, null_text, encoding)
        write_parquet(rows, f"{target}/{name}.parquet")
    return list(schemas)
