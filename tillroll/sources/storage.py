"""Where jobs keep the tables, versions and checkpoints they write.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir`` (a
shared file system such as HDFS or an object store), never a machine-local
folder.  Only a local-mode session without that setting gets a fresh
temporary folder, which is then also set as the checkpoint folder.
File-system calls go through Hadoop's FileSystem so any URI scheme works.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_area(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        if current.isDefined():
            configured = current.get()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; jobs write their tables there"
        )
    local = tempfile.mkdtemp(prefix="tillroll-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext._jsc.sc().getCheckpointDir().get().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return f"{work_area(spark)}/tillroll/{job}/{uuid.uuid4().hex}"


def written_once(rows: DataFrame, job: str) -> DataFrame:
    """Write ``rows`` to a new folder under the shared work area and read them back.

    Later steps start from stored rows, whichever executors are lost meanwhile, and a join on
    them can still be split by adaptive execution where one key has many rows."""
    path = new_run_dir(rows.sparkSession, job)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def write_new_text(spark: SparkSession, path: str, text: str) -> bool:
    """Publish a small text file atomically: write a sibling, then rename.

    Returns False, leaving the existing file alone, when ``path`` already
    exists; commit markers are therefore written once and never replaced.
    """
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        return False
    jvm = spark._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return bool(fs.rename(tmp, hpath))


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself wrote in this run."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)
