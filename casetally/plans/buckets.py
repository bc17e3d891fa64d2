"""Current tables stored in buckets, so that a new export rewrites only what it touches.

An id always falls into the same bucket, by hash.  Applying an export reads the
buckets of its ids, merges them, and replaces just those folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.operators.current import latest_export_rows
from casetally.plans.ingest import merge_current
from casetally.plans.prepared import TIMECARD_CURRENT_SQL
from casetally.sources.exports import TIMECARDS, ExportKind, drop_footers, export_files, ingest, read_table, typed_export
from casetally.sources.locations import run_dir
from casetally.sources.sinks import write_once
from casetally.sources.versioned import file_system

BUCKETS = 64


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("bucket")


def upsert_buckets(spark: SparkSession, table_dir: str, raw_export: DataFrame, kind: ExportKind, buckets: int = BUCKETS) -> list[int]:
    """Apply raw export records to the bucketed current table in `table_dir`; returns the buckets rewritten.

    Spark writes the merged rows beside the table and replaces the buckets once
    all are written.  If a run stops while buckets are replaced, applying the same export again completes it, since an
    export that is applied twice changes nothing.  A table keeps the number of
    `buckets` that it began with.
    """
    fs, path, _ = file_system(spark, table_dir)
    if not fs.exists(path):
        records = drop_footers(typed_export(raw_export, kind))
        if records.isEmpty():
            return []
        _replace_buckets(latest_export_rows(records, kind.key, version=("version",)), table_dir, kind, buckets)
        written = spark.read.parquet(table_dir).select("bucket").distinct()
        return sorted(r["bucket"] for r in written.collect())  # at most one row per bucket
    new = write_once(ingest(raw_export, kind).select("*", _bucket(kind.key, buckets)), "bucket-records")
    touched = sorted(r["bucket"] for r in new.select("bucket").distinct().collect())
    if touched:
        stored = spark.read.parquet(table_dir).where(F.col("bucket").isin(touched)).select(*kind.output_columns)
        _replace_buckets(merge_current(stored, new.select(*kind.output_columns), kind), table_dir, kind, buckets)
    return touched


def _replace_buckets(rows: DataFrame, table_dir: str, kind: ExportKind, buckets: int) -> None:
    """Replace the buckets of `rows`.  Rows of a bucket go to one file; only a bucket with far more than its share is split."""
    ready = rows.select(*kind.output_columns, _bucket(kind.key, buckets)).hint("rebalance", "bucket")
    ready.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(table_dir)


def read_buckets(spark: SparkSession, table_dir: str, kind: ExportKind) -> DataFrame:
    """The current table stored in `table_dir`."""
    return spark.read.parquet(table_dir).select(*kind.output_columns)


def timecard_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a bucketed timecard table from all exports but the latest, apply that one, and return the table."""
    table, raw = run_dir(spark, "timecard_buckets"), read_table(spark, data_dir, TIMECARDS.table)
    files = write_once(export_files(raw), "export-files")
    newest = files.orderBy(F.desc("version")).limit(1).collect()
    name = newest[0]["export_file"] if newest else None
    for part in (raw.where(F.col("export_file") != name), raw.where(F.col("export_file") == name)):
        upsert_buckets(spark, table, part, TIMECARDS)
    return read_buckets(spark, table, TIMECARDS)


TIMECARD_BUCKETS_SQL = TIMECARD_CURRENT_SQL
