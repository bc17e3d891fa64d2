"""Reports over changing folders and other windows; what report queries write as CSV."""

from __future__ import annotations

import csv
import datetime as dt
import glob

from casetally.plans import dashboard, exploratory, snapshot, team_report
from casetally.plans.prepared import SupportData
from casetally.sources.exports import TIMECARDS, ingest
from exports import TIMECARD_SCHEMA, timecard_export

JUNE = dt.datetime(2021, 6, 1, 12, 0)


def test_exports_that_land_later_are_read_in_the_same_session(spark, tmp_path):
    folder = str(tmp_path / "timecards")
    read = lambda: {r.svc for r in ingest(spark.read.parquet(folder), TIMECARDS).collect()}
    for i in (1, 2):
        rows = timecard_export(f"r{i}.csv", JUNE, [(f"SVC-{i}", "Ada Voss", "Solved", "Setup Fix", "6/1/2021")])
        spark.createDataFrame(rows, TIMECARD_SCHEMA).write.mode("append").parquet(folder)
        assert read() == {f"SVC-{n}" for n in range(1, i + 1)}


def test_reporting_window_moves_and_leaves_other_months_alone(spark, small_dir):
    usual = {r["month"]: r for r in dashboard.monthly_ratio_series(spark, small_dir).collect()}
    d = SupportData.from_dir(spark, small_dir).reporting(dt.date(2021, 6, 1), dt.date(2021, 8, 1))
    moved = {r["month"]: r for r in dashboard.monthly_ratio_series_from(d.cases_monthly, d.svc_monthly).collect()}
    assert sorted(moved) == [dt.date(2021, 6, 1), dt.date(2021, 7, 1)]
    assert moved[dt.date(2021, 6, 1)] == usual[dt.date(2021, 6, 1)]


def _csv(path) -> list[list[str]]:
    (part,) = glob.glob(f"{path}/part-*")
    with open(part, newline="") as f:
        return list(csv.reader(f))


def test_share_reports_write_numbered_csv(spark, small_dir, tmp_path):
    shares = snapshot.top_subresolution_share(spark, small_dir, str(tmp_path / "top")).collect()
    header, *rows = _csv(tmp_path / "top")
    assert header == ["row", "subresolution", "per", "owner"]
    assert [r[0] for r in rows] == [str(i + 1) for i in range(len(shares))]
    assert [float(r[2]) for r in rows] == sorted((r["per"] for r in shares), reverse=True)
    assert {r[1] for r in rows} == {r["subresolution"] or "NA" for r in shares}


def test_top_counts_are_written_where_asked(spark, small_dir, tmp_path):
    top = exploratory.top_subresolution_counts(spark, small_dir, str(tmp_path / "top")).collect()
    assert _csv(tmp_path / "top") == [["subresolution", "total"], *[[r["subresolution"], str(r["total"])] for r in top]]


def test_date_filters_keep_the_plan_small(spark, small_dir):
    """The date parser reads its input once, however often a filter on the date is pushed down."""
    plan = team_report.team_scorecard(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("make_date") <= 16


def test_exploratory_tables_read_the_prepared_ones(spark, small_dir, tmp_path):
    d = SupportData.from_dir(spark, small_dir)
    exploratory.write_exploratory_report(d, str(tmp_path))
    assert all(str(tmp_path) in f for table in (d.svc_enriched, d.svc_coded, d.cases_daily) for f in table.inputFiles())
    assert _csv(tmp_path / "team_scorecard.csv")[0][:2] == ["team", "total_cases"]


def test_team_report_computes_team_timecards_once(spark, small_dir, tmp_path):
    d = SupportData.from_dir(spark, small_dir)
    team_report.write_team_report(d, str(tmp_path))
    assert all(str(tmp_path) in f for f in d.team_timecards.inputFiles())


def test_snapshot_moves_its_rows_once(spark, small_dir):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for tables too large to broadcast
    try:
        plan = SupportData.from_dir(spark, small_dir).snapshot._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert moved and not any("owner#" in line for line in moved)
