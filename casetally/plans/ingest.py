"""Ingest and merge jobs: raw exports to typed tables, and successive exports
to current tables that show each id as its latest export does."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casetally.operators.current import latest_export_rows
from casetally.operators.joins import checked_broadcast
from casetally.sources.csv_exports import parse_export_files, rejected_files
from casetally.sources.exports import CASES, TIMECARDS, ExportKind, drop_footers, ingest, read_table, typed_export
from casetally.sources.locations import run_dir
from casetally.sources.sinks import write_table
from casetally.sources.versioned import commit, read_current


def run_ingest(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Write the typed timecard and case tables under `output_dir`.

    The tables are replaced as a whole, so a rerun after a stop leaves the same
    table and no duplicates.
    """
    out = output_dir.rstrip("/")
    write_table(ingest(read_table(spark, data_dir, TIMECARDS.table), TIMECARDS), f"{out}/timecard_records")
    write_table(ingest(read_table(spark, data_dir, CASES.table), CASES), f"{out}/case_records")


def run_csv_ingest(spark: SparkSession, files: DataFrame, kind: ExportKind, output_dir: str) -> DataFrame:
    """Write the records of whole CSV export files, and the files rejected for
    a missing column, under `output_dir`; return the records as written."""
    out = output_dir.rstrip("/")
    write_table(rejected_files(files, kind), f"{out}/rejected_files")
    write_table(parse_export_files(files, kind), f"{out}/records")
    return spark.read.parquet(f"{out}/records")


def merge_current(stored: DataFrame | None, new_records: DataFrame, kind: ExportKind) -> DataFrame:
    """Upsert typed export records into a current table by id.

    The current table keeps each id's rows from its latest export, and
    "latest" is a maximum, so merging is the same rule applied to the stored
    rows plus the new ones.  Stored rows of the export files being applied are
    replaced by the new records first, so applying an export again (or a file
    that grew since it was first applied) never doubles a record, while a
    record repeated inside one export stays repeated.  The list of files is
    small and broadcast after a size check; the merge itself is one shuffle
    on the id.
    """
    if stored is None:
        rows = new_records
    else:
        files = checked_broadcast(new_records.select("export_file").distinct())
        rows = stored.join(files, "export_file", "left_anti").unionByName(new_records)
    return latest_export_rows(rows, kind.key)


def upsert_export(spark: SparkSession, table_dir: str, raw_export: DataFrame, kind: ExportKind) -> int:
    """Apply one raw export (footer still attached) to the stored current table.

    The new state is written as the next version of `table_dir`; applying the
    same export twice, or rerunning after a stop, yields the same table.
    Returns the committed version number.
    """
    stored = read_current(spark, table_dir)
    if stored is None:
        merged = latest_export_rows(drop_footers(typed_export(raw_export, kind)), kind.key, version=("version",))
    else:
        merged = merge_current(stored, ingest(raw_export, kind), kind)
    return commit(spark, table_dir, merged.select(*kind.output_columns))


def _ingest_job(spark: SparkSession, data_dir: str, kind: ExportKind, job: str) -> DataFrame:
    out = f"{run_dir(spark, job)}/records"
    write_table(ingest(read_table(spark, data_dir, kind.table), kind), out)
    return spark.read.parquet(out)


def _current_job(spark: SparkSession, data_dir: str, kind: ExportKind, job: str) -> DataFrame:
    table_dir = f"{run_dir(spark, job)}/current"
    upsert_export(spark, table_dir, read_table(spark, data_dir, kind.table), kind)
    return read_current(spark, table_dir)


def timecard_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed timecard table into a fresh folder and return it."""
    return _ingest_job(spark, data_dir, TIMECARDS, "timecard_export_ingest")


def case_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed case table into a fresh folder and return it."""
    return _ingest_job(spark, data_dir, CASES, "case_export_ingest")


def timecard_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records of the raw timecard CSV files into a fresh folder and return them."""
    files = read_table(spark, data_dir, "timecard_csv_files")
    return run_csv_ingest(spark, files, TIMECARDS, run_dir(spark, "timecard_csv_ingest"))


def case_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records of the raw case CSV files into a fresh folder and return them."""
    files = read_table(spark, data_dir, "case_csv_files")
    return run_csv_ingest(spark, files, CASES, run_dir(spark, "case_csv_ingest"))


def timecard_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every timecard export into a new current table and return it."""
    return _current_job(spark, data_dir, TIMECARDS, "timecard_current")


def case_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every case export into a new current table and return it."""
    return _current_job(spark, data_dir, CASES, "case_current")
