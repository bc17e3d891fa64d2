"""The support dashboard: monthly SVCs per 100 cases and its companion panels.

A dashboard segment is a roster team, or All for every row (null teams
included).  The single-segment functions answer one panel for one segment; the
``*_by_segment`` functions answer every segment in one pass, aggregating the
facts once per (team, month) and rolling the small result up to All, instead of
rescanning the facts for each segment.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casetally.functions.numeric import percent, rate_per_100
from casetally.operators.aggregates import (
    chart_positions,
    pivot_counts,
    row_total,
    strict_mean,
    top_n_with_ties,
    with_total,
)
from casetally.plans.ingest import run_csv_ingest
from casetally.plans.prepared import SupportData, prepared_sql
from casetally.sources.exports import CASES, TIMECARDS, read_table
from casetally.sources.locations import run_dir
from casetally.sources.sinks import write_table

ALL = "All"
# Segments shown on the dashboard pages, in page order.
DASHBOARD_SEGMENTS = ("All", "Enterprise", "Mid Market", "Small", "NetX", "Five Star")
NOT_CODED = "Not Coded"
TOP_SUBRESOLUTIONS = 10


def select_segment(df: DataFrame, segment: str = ALL, team_col: str = "team") -> DataFrame:
    """Rows of one team (exact match), or every row for All."""
    return df if segment == ALL else df.where(F.col(team_col) == F.lit(segment))


def _count(name: str) -> Column:
    return F.count(F.lit(1)).alias(name)


# -- one segment ------------------------------------------------------------------


def monthly_ratio_series_from(cases_monthly: DataFrame, svc_monthly: DataFrame, segment: str = ALL) -> DataFrame:
    """SVCs per 100 cases per month with cases; SVC count and ratio null for months without SVCs."""
    return ratio_of_counts(
        monthly_counts(select_segment(cases_monthly, segment), "total_cases"),
        monthly_counts(select_segment(svc_monthly, segment), "total_svcs"),
    )


def monthly_counts(records: DataFrame, name: str) -> DataFrame:
    """Number of records per month, as column `name`."""
    return records.groupBy("month").agg(_count(name))


def ratio_of_counts(cases: DataFrame, svcs: DataFrame) -> DataFrame:
    """The monthly ratio from the `monthly_counts` ``total_cases`` and ``total_svcs``."""
    return (
        cases.join(svcs, "month", "left")
        .select("month", "total_cases", "total_svcs", rate_per_100(F.col("total_svcs"), F.col("total_cases")).alias("ratio"))
        .orderBy("month")
    )


def monthly_ratio_from(cases_monthly: DataFrame, svc_monthly: DataFrame, segment: str = ALL) -> DataFrame:
    """As `monthly_ratio_series_from`, the month written as an MM/yyyy label after sorting."""
    series = monthly_ratio_series_from(cases_monthly, svc_monthly, segment)
    return series.orderBy("month").select(
        F.date_format("month", "MM/yyyy").alias("date"), "total_cases", "total_svcs", "ratio"
    )


def monthly_volume_series_from(cases_monthly: DataFrame, svc_monthly: DataFrame, segment: str = ALL) -> DataFrame:
    """Monthly case count beside ten times the monthly SVC count, for a two-line chart."""
    series = monthly_ratio_series_from(cases_monthly, svc_monthly, segment)
    return series.select(
        "month",
        F.col("total_cases").alias("case_total"),
        (F.col("total_svcs") * 10).cast("bigint").alias("svc_total"),
    ).orderBy("month")


def monthly_averages_from(cases_monthly: DataFrame, svc_monthly: DataFrame, segment: str = ALL) -> DataFrame:
    """One row: mean monthly cases and SVCs over months with cases.

    The SVC mean is null when any such month has no SVCs; both are null when
    there are no months.
    """
    series = monthly_ratio_series_from(cases_monthly, svc_monthly, segment)
    return series.agg(
        F.avg("total_cases").cast("double").alias("cases"),
        strict_mean("total_svcs").cast("double").alias("svcs"),
    )


def in_latest_month(svc_monthly: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """`rows` (default: all of `svc_monthly`) of the greatest month over all
    dashboard timecards, whatever their team or codes.

    The one-row maximum is broadcast into a semi join, so the timecards are
    planned once (the shared shuffle is reused) and filtered where they are.
    """
    rows = svc_monthly if rows is None else rows
    last = svc_monthly.agg(F.max("month").alias("_last"))
    return rows.join(F.broadcast(last), rows["month"] == last["_last"], "left_semi")


def latest_month_counts(svc_monthly: DataFrame) -> DataFrame:
    """Timecards per (team, subresolution) in the greatest dashboard month,
    taken over all timecards whatever their team or codes.

    A window over the aggregated rows finds the greatest month, so the
    timecards are planned once.
    """
    by_month = svc_monthly.groupBy("team", "subresolution", "month").agg(_count("_n"))
    last = F.max("month").over(Window.partitionBy())
    return by_month.withColumn("_last", last).where(F.col("month") == F.col("_last")).drop("month", "_last")


def top_subresolutions_last_month_from(svc_monthly: DataFrame, segment: str = ALL) -> DataFrame:
    """The ten most frequent sub-resolutions (ties kept) in the latest month, as
    shares of the segment's coded timecards in that month."""
    base = select_segment(latest_month_counts(svc_monthly), segment).where(F.col("subresolution").isNotNull())
    counts = with_total(base.groupBy("subresolution").agg(F.sum("_n").alias("_n")), "_n")
    shares = counts.select("subresolution", percent(F.col("_n"), F.col("_total")).alias("percent"))
    return top_n_with_ties(shares, "percent", TOP_SUBRESOLUTIONS).orderBy(
        F.col("percent").desc(), F.col("subresolution")
    )


def subresolution_chart_order_from(svc_monthly: DataFrame) -> DataFrame:
    """Bar-chart positions of the All segment's top sub-resolutions."""
    top = top_subresolutions_last_month_from(svc_monthly, ALL)
    return chart_positions(top, "subresolution", "percent").select("subresolution", "percent", "position").orderBy("position")


def month_label(c: str = "month") -> Column:
    return F.date_format(c, "yyyy-MM")


def breakdown_months(svc_monthly: DataFrame) -> list[str]:
    """yyyy-MM labels of every month of the dashboard timecards, ascending.

    The list is bounded by the dashboard window (eleven months), so it is
    collected to name the pivot columns.
    """
    rows = svc_monthly.select(month_label().alias("m")).distinct().collect()
    return sorted(r["m"] for r in rows if r["m"] is not None)


def _breakdown_rows(svc_monthly: DataFrame) -> DataFrame:
    uncoded = F.col("subresolution").isNull() | F.col("resolution").isNull()
    return svc_monthly.withColumn(
        "subresolution", F.when(uncoded, F.lit(NOT_CODED)).otherwise(F.col("subresolution"))
    ).withColumn("_label", month_label())


def _finish_breakdown(wide: DataFrame, months: Sequence[str], keys: Sequence[str]) -> DataFrame:
    out = row_total(wide, months, "total")
    out = out.where(F.col("resolution").isNotNull() & (F.col("subresolution") != F.lit(NOT_CODED)))
    return out.select(*keys, "resolution", "subresolution", *months, "total")


def resolution_breakdown_from(svc_monthly: DataFrame, segment: str = ALL, months: Sequence[str] | None = None) -> DataFrame:
    """Timecards by resolution, sub-resolution and month, wide, zero-filled, with a row total.

    Rows missing a code are counted as Not Coded and dropped after the pivot,
    so a month holding only such rows still appears as a column of zeros.
    Ordered by total descending.
    """
    rows = _breakdown_rows(select_segment(svc_monthly, segment))
    months = list(months) if months is not None else breakdown_months(select_segment(svc_monthly, segment))
    wide = pivot_counts(rows, ["resolution", "subresolution"], "_label", months)
    return _finish_breakdown(wide, months, []).orderBy(
        F.col("total").desc(), F.col("resolution"), F.col("subresolution")
    )


# -- every segment at once ----------------------------------------------------------


def _team_and_all(counts: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Per-team aggregated rows plus their roll-up to All.

    Adds ``segment`` (the team, or All) and ``is_all``; a null team stays a
    segment of its own with ``is_all`` false.  Every aggregated row counts once
    for its team and once for All, so the input is planned once.
    """
    both = F.array(
        F.struct(F.col("team").alias("segment"), F.lit(False).alias("is_all")),
        F.struct(F.lit(ALL).alias("segment"), F.lit(True).alias("is_all")),
    )
    doubled = counts.select(F.inline(both), *keys, *measures)
    return doubled.groupBy("segment", "is_all", *keys).agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])


def _segment_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    r = right.withColumnRenamed("segment", "_seg").withColumnRenamed("is_all", "_all")
    for k in keys:
        r = r.withColumnRenamed(k, f"_{k}")
    cond = left["segment"].eqNullSafe(r["_seg"]) & (left["is_all"] == r["_all"])
    for k in keys:
        cond = cond & left[k].eqNullSafe(r[f"_{k}"])
    return left.join(r, cond, "left").drop("_seg", "_all", *[f"_{k}" for k in keys])


def monthly_counts_by_segment(cases_monthly: DataFrame, svc_monthly: DataFrame) -> DataFrame:
    """segment, is_all, month, total_cases, total_svcs and ratio for every team and All."""
    cases = _team_and_all(cases_monthly.groupBy("team", "month").agg(_count("total_cases")), ["month"], ["total_cases"])
    svcs = _team_and_all(svc_monthly.groupBy("team", "month").agg(_count("total_svcs")), ["month"], ["total_svcs"])
    joined = _segment_join(cases, svcs, ["month"])
    return joined.select(
        "segment", "is_all", "month", "total_cases", "total_svcs",
        rate_per_100(F.col("total_svcs"), F.col("total_cases")).alias("ratio"),
    )


def team_monthly_ratio_from(cases_monthly: DataFrame, svc_monthly: DataFrame) -> DataFrame:
    """SVCs per 100 cases by month for every team of the dashboard cases and for All."""
    return monthly_counts_by_segment(cases_monthly, svc_monthly).orderBy(
        F.col("is_all").desc(), F.col("segment").asc_nulls_last(), "month"
    )


def _dashboard_only(df: DataFrame, segments: Sequence[str]) -> DataFrame:
    teams = [s for s in segments if s != ALL]
    keep = F.col("is_all") if ALL in segments else F.lit(False)
    return df.where(keep | (~F.col("is_all") & F.col("segment").isin(*teams)))


def top_subresolutions_by_segment(svc_monthly: DataFrame, segments: Sequence[str] | None = None) -> DataFrame:
    """Latest-month top-ten sub-resolution shares (ties kept) for every team and All."""
    base = latest_month_counts(svc_monthly).where(F.col("subresolution").isNotNull())
    counts = _team_and_all(base, ["subresolution"], ["_n"])
    if segments is not None:
        counts = _dashboard_only(counts, segments)
    part = ["segment", "is_all"]
    shares = counts.withColumn("_base", F.sum("_n").over(Window.partitionBy(*part))).withColumn(
        "percent", percent(F.col("_n"), F.col("_base"))
    )
    return top_n_with_ties(shares, "percent", TOP_SUBRESOLUTIONS, part).drop("_n", "_base")


def top_subresolutions_by_team_from(svc_monthly: DataFrame) -> DataFrame:
    """Every team's and All's latest-month top-ten sub-resolutions, one table."""
    top = top_subresolutions_by_segment(svc_monthly)
    return top.select(F.col("segment").alias("team"), "subresolution", "percent").orderBy(
        F.col("team").asc_nulls_last(), F.col("percent").desc(), "subresolution"
    )


def resolution_breakdown_by_segment(svc_monthly: DataFrame, segments: Sequence[str] = DASHBOARD_SEGMENTS) -> DataFrame:
    """The breakdown panel for each segment; all segments share one month-column list."""
    months = breakdown_months(svc_monthly)
    rows = _breakdown_rows(svc_monthly)
    wide = pivot_counts(rows, ["team", "resolution", "subresolution"], "_label", months)
    both = _dashboard_only(_team_and_all(wide, ["resolution", "subresolution"], months), segments)
    return _finish_breakdown(both, months, ["segment"]).orderBy(
        "segment", F.col("total").desc(), "resolution", "subresolution"
    )


def segment_dashboard_tables(d: SupportData, segments: Sequence[str] = DASHBOARD_SEGMENTS) -> dict[str, DataFrame]:
    """Every dashboard panel for every segment, each table led by a segment column.

    Each panel aggregates the facts once for all segments.
    """
    counts = _dashboard_only(monthly_counts_by_segment(d.cases_monthly, d.svc_monthly), segments)
    ratio = counts.select("segment", "month", "total_cases", "total_svcs", "ratio")
    volume = counts.select(
        "segment", "month", F.col("total_cases").alias("case_total"),
        (F.col("total_svcs") * 10).cast("bigint").alias("svc_total"),
    )
    wanted = d.spark.createDataFrame([(s,) for s in segments], "segment string")
    means = counts.groupBy("segment").agg(
        F.avg("total_cases").cast("double").alias("cases"), strict_mean("total_svcs").cast("double").alias("svcs")
    )
    averages = wanted.join(means, "segment", "left")
    top = top_subresolutions_by_segment(d.svc_monthly, segments).select("segment", "subresolution", "percent")
    return {
        "monthly_ratio": ratio.orderBy("segment", "month"),
        "monthly_volume": volume.orderBy("segment", "month"),
        "monthly_averages": averages.orderBy("segment"),
        "top_subresolutions": top.orderBy("segment", F.col("percent").desc(), "subresolution"),
        "resolution_breakdown": resolution_breakdown_by_segment(d.svc_monthly, segments),
    }


def run_segment_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str, first_month: dt.date | None = None, until: dt.date | None = None
) -> DataFrame:
    """Refresh the dashboard: prepare the sources once, write the volume,
    averages, top sub-resolution and breakdown panels, return the ratio panel.

    `first_month` and `until` (itself outside) move the reporting window.
    """
    return write_dashboard(SupportData.from_dir(spark, data_dir).reporting(first_month, until), output_dir)


def write_dashboard(d: SupportData, output_dir: str) -> DataFrame:
    """Write every dashboard panel of `d` under `output_dir`; return the ratio panel.

    Each source is read once: its typed copy under `output_dir` serves for the
    footers, the latest exports and the panels.
    """
    out = output_dir.rstrip("/")
    d.materialise(f"{out}/prepared", "roster", "typed_cases", "typed_timecards")
    d.materialise(f"{out}/prepared", "cases_monthly", "svc_monthly")
    for name, df in segment_dashboard_tables(d).items():
        write_table(df.coalesce(1), f"{out}/{name}")
    return d.spark.read.parquet(f"{out}/monthly_ratio")


def run_dashboard_from_csv(
    spark: SparkSession,
    timecard_files: DataFrame,
    case_files: DataFrame,
    roster: DataFrame,
    output_dir: str,
    first_month: dt.date | None = None,
    until: dt.date | None = None,
) -> DataFrame:
    """Refresh the dashboard from raw CSV export files (``file_name`` and ``content``).

    Besides the panels, `output_dir` gets each kind's records and the files
    rejected for a missing column.
    """
    out = output_dir.rstrip("/")
    timecards = run_csv_ingest(spark, timecard_files, TIMECARDS, f"{out}/timecards")
    cases = run_csv_ingest(spark, case_files, CASES, f"{out}/support_cases")
    return write_dashboard(SupportData(spark, timecards, cases, roster).reporting(first_month, until), out)


# -- path-level entry points ---------------------------------------------------------


def segment_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every dashboard panel into a fresh folder under the work folder;
    return the monthly ratio panel."""
    return run_segment_dashboard(spark, data_dir, run_dir(spark, "segment_dashboard"))


def dashboard_from_csv(
    spark: SparkSession, data_dir: str, first_month: dt.date | None = None, until: dt.date | None = None
) -> DataFrame:
    """Refresh the dashboard from the raw CSV files into a fresh folder; return the monthly ratio panel."""
    files = [read_table(spark, data_dir, name) for name in ("timecard_csv_files", "case_csv_files", "roster")]
    return run_dashboard_from_csv(spark, *files, run_dir(spark, "dashboard_from_csv"), first_month, until)


def monthly_ratio(
    spark: SparkSession, data_dir: str, segment: str = ALL, first_month: dt.date | None = None, until: dt.date | None = None
) -> DataFrame:
    """SVCs per 100 cases by month; `first_month` and `until` (itself outside) move the reporting window."""
    d = SupportData.from_dir(spark, data_dir).reporting(first_month, until)
    return monthly_ratio_from(d.cases_monthly, d.svc_monthly, segment)


def monthly_ratio_series(spark: SparkSession, data_dir: str, segment: str = ALL) -> DataFrame:
    d = SupportData.from_dir(spark, data_dir)
    return monthly_ratio_series_from(d.cases_monthly, d.svc_monthly, segment)


def monthly_volume_series(spark: SparkSession, data_dir: str, segment: str = ALL) -> DataFrame:
    d = SupportData.from_dir(spark, data_dir)
    return monthly_volume_series_from(d.cases_monthly, d.svc_monthly, segment)


def monthly_averages(spark: SparkSession, data_dir: str, segment: str = ALL) -> DataFrame:
    d = SupportData.from_dir(spark, data_dir)
    return monthly_averages_from(d.cases_monthly, d.svc_monthly, segment)


def top_subresolutions_last_month(spark: SparkSession, data_dir: str, segment: str = ALL) -> DataFrame:
    return top_subresolutions_last_month_from(SupportData.from_dir(spark, data_dir).svc_monthly, segment)


def subresolution_chart_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return subresolution_chart_order_from(SupportData.from_dir(spark, data_dir).svc_monthly)


def team_monthly_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    d = SupportData.from_dir(spark, data_dir)
    return team_monthly_ratio_from(d.cases_monthly, d.svc_monthly)


def top_subresolutions_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_subresolutions_by_team_from(SupportData.from_dir(spark, data_dir).svc_monthly)


def resolution_breakdown(spark: SparkSession, data_dir: str, segment: str = ALL) -> DataFrame:
    return resolution_breakdown_from(SupportData.from_dir(spark, data_dir).svc_monthly, segment)


# -- reference SQL (DuckDB) for the tests ----------------------------------------------------

_RATIO_SERIES_CTES = """
c AS (SELECT month, count(*) AS total_cases FROM cases_monthly GROUP BY month),
s AS (SELECT month, count(*) AS total_svcs FROM svc_monthly GROUP BY month),
series AS (
  SELECT c.month, c.total_cases, s.total_svcs,
         round_even(CAST(s.total_svcs AS DOUBLE) / c.total_cases * 100, 3) AS ratio
  FROM c LEFT JOIN s ON c.month = s.month)"""

MONTHLY_RATIO_SERIES_SQL = prepared_sql("SELECT * FROM series", _RATIO_SERIES_CTES)
MONTHLY_RATIO_SQL = prepared_sql(
    "SELECT strftime(month, '%m/%Y') AS date, total_cases, total_svcs, ratio FROM series", _RATIO_SERIES_CTES
)
MONTHLY_VOLUME_SERIES_SQL = prepared_sql(
    "SELECT month, total_cases AS case_total, total_svcs * 10 AS svc_total FROM series", _RATIO_SERIES_CTES
)
MONTHLY_AVERAGES_SQL = prepared_sql(
    "SELECT CAST(avg(total_cases) AS DOUBLE) AS cases, "
    "CASE WHEN count(total_svcs) = count(*) THEN CAST(avg(total_svcs) AS DOUBLE) END AS svcs FROM series",
    _RATIO_SERIES_CTES,
)

_TOP_LAST_MONTH_CTES = """
base AS (SELECT subresolution FROM svc_monthly
         WHERE month = (SELECT max(month) FROM svc_monthly) AND subresolution IS NOT NULL),
shares AS (SELECT subresolution, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM base) * 100 AS percent
           FROM base GROUP BY subresolution),
top AS (SELECT subresolution, percent FROM (SELECT *, rank() OVER (ORDER BY percent DESC) AS rk FROM shares)
        WHERE rk <= 10)"""

TOP_SUBRESOLUTIONS_LAST_MONTH_SQL = prepared_sql("SELECT * FROM top", _TOP_LAST_MONTH_CTES)
SUBRESOLUTION_CHART_ORDER_SQL = prepared_sql(
    "SELECT subresolution, percent, "
    "CAST(row_number() OVER (ORDER BY percent DESC, subresolution ASC) AS INT) AS position FROM top",
    _TOP_LAST_MONTH_CTES,
)

TEAM_MONTHLY_RATIO_SQL = prepared_sql(
    """
SELECT c.segment, c.is_all, c.month, c.total_cases, s.total_svcs,
       round_even(CAST(s.total_svcs AS DOUBLE) / c.total_cases * 100, 3) AS ratio
FROM c LEFT JOIN s ON c.segment IS NOT DISTINCT FROM s.segment AND c.is_all = s.is_all AND c.month = s.month""",
    """
c AS (SELECT team AS segment, FALSE AS is_all, month, count(*) AS total_cases FROM cases_monthly GROUP BY team, month
      UNION ALL SELECT 'All', TRUE, month, count(*) FROM cases_monthly GROUP BY month),
s AS (SELECT team AS segment, FALSE AS is_all, month, count(*) AS total_svcs FROM svc_monthly GROUP BY team, month
      UNION ALL SELECT 'All', TRUE, month, count(*) FROM svc_monthly GROUP BY month)""",
)

TOP_SUBRESOLUTIONS_BY_TEAM_SQL = prepared_sql(
    """
SELECT team, subresolution, percent
FROM (SELECT *, rank() OVER (PARTITION BY team ORDER BY percent DESC) AS rk FROM shares) WHERE rk <= 10""",
    """
base AS (SELECT team, subresolution FROM svc_monthly
         WHERE month = (SELECT max(month) FROM svc_monthly) AND subresolution IS NOT NULL
         UNION ALL
         SELECT 'All', subresolution FROM svc_monthly
         WHERE month = (SELECT max(month) FROM svc_monthly) AND subresolution IS NOT NULL),
counts AS (SELECT team, subresolution, count(*) AS n FROM base GROUP BY team, subresolution),
shares AS (SELECT team, subresolution, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY team) * 100 AS percent
           FROM counts)""",
)

SEGMENT_DASHBOARD_SQL = prepared_sql(
    """
SELECT c.segment, c.month, c.total_cases, s.total_svcs,
       round_even(CAST(s.total_svcs AS DOUBLE) / c.total_cases * 100, 3) AS ratio
FROM c LEFT JOIN s ON c.segment = s.segment AND c.month = s.month""",
    """
seg AS (SELECT * FROM (VALUES ('All'), ('Enterprise'), ('Mid Market'), ('Small'), ('NetX'), ('Five Star')) v(segment)),
c AS (SELECT seg.segment, m.month, count(*) AS total_cases FROM cases_monthly m
      JOIN seg ON seg.segment = 'All' OR m.team = seg.segment GROUP BY seg.segment, m.month),
s AS (SELECT seg.segment, m.month, count(*) AS total_svcs FROM svc_monthly m
      JOIN seg ON seg.segment = 'All' OR m.team = seg.segment GROUP BY seg.segment, m.month)""",
)
