"""The All-segment monthly SVCs-per-100-cases table, maintained while case and
timecard export records stream in.

Both fact streams feed their own streaming merge (`casetally.streaming.merge`),
so re-pulled records replace older ones and footers are dropped once their
file is complete.  After every micro-batch the monthly counts of its own stream
are taken anew from the merged table, and the ratio of both streams' counts is
committed as a new version of ``<work_dir>/monthly_ratio``.  Re-pulls retract
earlier counts, which an append-only streaming aggregation cannot express,
hence the new count over the merged table.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

from casetally.plans.dashboard import monthly_counts, ratio_of_counts
from casetally.plans.prepared import SupportData
from casetally.sources.exports import CASES, TIMECARDS, ExportKind, read_table
from casetally.sources.versioned import commit, read_current
from casetally.sources.locations import run_dir
from casetally.streaming.merge import merged_table, start_merge, stream_source


# Where the merge of each kind of export works, below the folder of the ratio.
_FOLDERS = {CASES: "cases", TIMECARDS: "timecards"}
_lock = threading.Lock()


def refresh_counts(spark: SparkSession, work_dir: str, roster: DataFrame, kind: ExportKind) -> None:
    """Count the merged records of one kind by month, and bring the ratio up to date with them."""
    merged = merged_table(spark, f"{work_dir}/{_FOLDERS[kind]}", kind)
    d = SupportData.from_current(spark, merged, merged, roster)
    counts = monthly_counts(d.cases_monthly, "total_cases") if kind is CASES else monthly_counts(d.svc_monthly, "total_svcs")
    commit(spark, f"{work_dir}/{_FOLDERS[kind]}/monthly", counts)
    with _lock:
        commit(spark, f"{work_dir}/monthly_ratio", ratio_of_counts(
            _counts(spark, work_dir, CASES, "total_cases"), _counts(spark, work_dir, TIMECARDS, "total_svcs")
        ))


def _counts(spark: SparkSession, work_dir: str, kind: ExportKind, name: str) -> DataFrame:
    found = read_current(spark, f"{work_dir}/{_FOLDERS[kind]}/monthly")
    return spark.createDataFrame([], f"month date, {name} bigint") if found is None else found


def run_monthly_ratio_stream(
    spark: SparkSession, cases_path: str, timecards_path: str, roster: DataFrame, work_dir: str, **opts
) -> DataFrame:
    """Run both merges over everything available and return the maintained ratio table."""
    mfpt = opts.pop("max_files_per_trigger", None)
    queries, counted = [], set()
    for kind, path in ((CASES, cases_path), (TIMECARDS, timecards_path)):

        def refresh(_batch_id: int, kind: ExportKind = kind) -> None:
            refresh_counts(spark, work_dir, roster, kind)
            counted.add(kind)

        source = stream_source(spark, path, mfpt)
        queries.append(start_merge(spark, source, f"{work_dir}/{_FOLDERS[kind]}", kind, on_commit=refresh, **opts))
    for q in queries:
        q.awaitTermination()
    # Nothing new may have come, but the roster may be another one than in the last run.
    for kind in _FOLDERS:
        if kind not in counted:
            refresh_counts(spark, work_dir, roster, kind)
    return read_current(spark, f"{work_dir}/monthly_ratio")


def monthly_ratio_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both fact tables through their merges and keep the ratio table in a fresh folder."""
    work = run_dir(spark, "monthly_ratio_stream")
    base = data_dir.rstrip("/")
    return run_monthly_ratio_stream(
        spark, f"{base}/support_cases.parquet", f"{base}/timecards.parquet", read_table(spark, data_dir, "roster"), work
    )
