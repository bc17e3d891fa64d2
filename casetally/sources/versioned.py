"""Tables stored as numbered versions so that a rewrite is all-or-nothing.

A table directory holds ``v1``, ``v2``, ... subdirectories.  The current
version is the highest one that Spark finished writing (it carries Spark's
``_SUCCESS`` marker).  Writing version n+1 never touches version n, so a job
stopped halfway leaves the previous version current, and rerunning it
rewrites the unfinished version.  Works on any Hadoop-compatible file system.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d+)$")


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Numbers of the fully written versions, ascending."""
    fs, root, jvm = file_system(spark, table_dir)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        m = _VERSION.match(status.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def current_version(spark: SparkSession, table_dir: str) -> int | None:
    versions = committed_versions(spark, table_dir)
    return versions[-1] if versions else None


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The current version of the table, or None when nothing was committed yet."""
    v = current_version(spark, table_dir)
    return None if v is None else spark.read.parquet(f"{table_dir.rstrip('/')}/v{v}")


def commit(spark: SparkSession, table_dir: str, df: DataFrame, number: int | None = None) -> int:
    """Write `df` as the next version, or as version `number`, and return its number."""
    n = number or (current_version(spark, table_dir) or 0) + 1
    df.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/v{n}")
    return n
