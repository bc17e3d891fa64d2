"""The team report, the snapshot and the exploratory report straight from raw CSV export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casetally.plans.exploratory import write_exploratory_report
from casetally.plans.ingest import run_csv_ingest
from casetally.plans.prepared import SupportData
from casetally.plans.snapshot import write_snapshot
from casetally.plans.team_report import write_team_report
from casetally.sources.exports import CASES, TIMECARDS, read_table
from casetally.sources.locations import run_dir


def run_reports_from_csv(
    spark: SparkSession,
    timecard_files: DataFrame,
    case_files: DataFrame,
    roster: DataFrame,
    staff_dates: DataFrame,
    resolution_owners: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Write all three reports from whole CSV files (``file_name`` and ``content``); return the team scorecard.

    `output_dir` gets a folder for each report, and for each kind of export its
    records and ``rejected_files``, which names the missing columns.  Rejected
    files give no records and don't stop the job.  The current tables are
    computed once and serve all reports.
    """
    out = output_dir.rstrip("/")
    timecards = run_csv_ingest(spark, timecard_files, TIMECARDS, f"{out}/timecards")
    cases = run_csv_ingest(spark, case_files, CASES, f"{out}/support_cases")
    d = SupportData(spark, timecards, cases, roster, staff_dates, resolution_owners)
    d.materialise(f"{out}/current", "timecard_current", "case_current")
    scorecard = write_team_report(d, f"{out}/team_report")
    write_snapshot(d, f"{out}/snapshot")
    write_exploratory_report(d, f"{out}/exploratory_report")
    return scorecard


def reports_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three reports from the raw CSV files into a fresh folder; return the team scorecard."""
    names = ("timecard_csv_files", "case_csv_files", "roster", "staff_dates", "resolution_owners")
    return run_reports_from_csv(spark, *[read_table(spark, data_dir, n) for n in names], run_dir(spark, "reports_from_csv"))
