"""Versioned table sinks.

A job never deletes an earlier output.  Each write goes to a new version folder
under the table folder (``v<time>-<random>``); readers take the newest version
that finished (Spark's ``_SUCCESS`` marker).  A rerun therefore replaces what
readers see, an interrupted write is never read, and nothing outside the new
version folder is touched.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def new_version_name() -> str:
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, table_dir: str, fmt: str = "parquet", partition_by=None,
                header: bool = True) -> str:
    """Write ``df`` as a new version of the table at ``table_dir``; returns the version path."""
    path = f"{table_dir.rstrip('/')}/{new_version_name()}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    if fmt == "csv":
        writer = writer.option("header", header)
    writer.save(path)
    return path


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest completed version of a table, or None."""
    fs, p, jvm = _fs(spark, table_dir.rstrip("/"))
    if not fs.exists(p):
        return None
    names = sorted((s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()), reverse=True)
    for name in names:
        if name.startswith("v") and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{table_dir.rstrip('/')}/{name}/_SUCCESS")):
            return f"{table_dir.rstrip('/')}/{name}"
    return None


def read_table(spark: SparkSession, table_dir: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Read the newest completed version of a table written by :func:`write_table`."""
    path = latest_version(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no completed version under {table_dir}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(path)


def once(spark: SparkSession, table_dir: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The stored table at ``table_dir``, made and written first if no version of it has completed.

    A long job that keeps its steps this way continues after the last completed one.
    """
    path = latest_version(spark, table_dir) or write_table(make(), table_dir)
    return spark.read.parquet(path)
