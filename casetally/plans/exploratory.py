"""The exploratory timecard report over the team report's timecards:
per-day and per-week counts, code shares, counts with owners and the
scorecard written to CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.functions.dates import week_block
from casetally.operators.aggregates import count_by, ordered, share_by, top_n_with_ties
from casetally.plans import team_report as tr
from casetally.plans.prepared import SupportData, prepared_sql, share_sql
from casetally.sources.locations import run_dir
from casetally.sources.sinks import write_csv, write_once, write_table

# Teams hidden from the Setup Fix share chart after the shares are taken.
HIDDEN_FROM_FIX_CHART = ("Five Star", "Pune")


def svc_daily_counts_from(svc_enriched: DataFrame) -> DataFrame:
    return count_by(svc_enriched, "date", "count").orderBy("date")


def svc_weekly_counts_from(svc_enriched: DataFrame) -> DataFrame:
    rows = svc_enriched.select(F.year("date").alias("year"), week_block("date").alias("week"))
    return count_by(rows, ["year", "week"], "count").orderBy("year", "week")


def setup_fix_share_excluding_from(svc_enriched: DataFrame, hidden=HIDDEN_FROM_FIX_CHART) -> DataFrame:
    """Team shares of Setup Fix timecards; the hidden teams are removed only
    after the shares are taken, so the rest need not sum to 100."""
    base = svc_enriched.where(F.col("subresolution") == F.lit(tr.SETUP_FIX))
    shares = share_by(base, "team", "per")
    keep = F.col("team").isNull() | ~F.col("team").isin(*hidden)
    return ordered(shares.where(keep), "per", "team")


def top_subresolution_counts_from(svc_enriched: DataFrame, n: int = 10) -> DataFrame:
    coded = svc_enriched.where(F.col("subresolution").isNotNull())
    return ordered(top_n_with_ties(count_by(coded, "subresolution", "total"), "total", n), "total", "subresolution")


def subresolution_counts_with_owner_from(svc_enriched: DataFrame) -> DataFrame:
    """Every (sub-resolution, owner) pair with the count of its sub-resolution.

    Counting per (code, owner) and summing over the code's owners gives the
    code's total in one aggregation plus a small per-code roll-up.
    """
    pairs = count_by(svc_enriched, ["subresolution", "owner"], "_n")
    totals = pairs.groupBy("subresolution").agg(F.sum("_n").cast("bigint").alias("total"))
    r = totals.withColumnRenamed("subresolution", "_s")
    joined = pairs.join(r, pairs["subresolution"].eqNullSafe(r["_s"]), "inner")
    return ordered(joined.select("subresolution", "total", "owner"), "total", "subresolution", "owner")


def platform_admin_count_by_team_from(svc_enriched: DataFrame) -> DataFrame:
    return ordered(tr.code_count_by_team_from(svc_enriched, tr.PLATFORM_ADMIN), "total", "team")


def share_by_resolution_from(svc_enriched: DataFrame) -> DataFrame:
    return ordered(share_by(svc_enriched, "resolution", "per"), "per", "resolution")


def exploratory_tables(d: SupportData) -> dict[str, DataFrame]:
    e = d.svc_enriched
    return {
        "svc_share_by_team": tr.svc_share_by_team_from(e),
        "svc_by_month_number_enterprise": tr.svc_by_month_number_from(e, "Enterprise"),
        "svc_daily_counts": svc_daily_counts_from(e),
        "setup_fix_share_excluding": setup_fix_share_excluding_from(e),
        "top_subresolution_counts": top_subresolution_counts_from(e),
        "subresolution_counts_with_owner": subresolution_counts_with_owner_from(e),
        "platform_admin_count_by_team": platform_admin_count_by_team_from(e),
        "share_by_resolution": share_by_resolution_from(e),
        "implementation_count_by_team": tr.implementation_count_by_team_from(e),
        "assignee_share": tr.assignee_share_from(d.svc_coded),
        "assignee_count": tr.assignee_count_from(d.svc_coded),
        "share_by_owner": tr.share_by_owner_from(e),
        "team_scorecard": tr.team_scorecard_from(d.cases_daily, e),
    }


def run_exploratory_report(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write the exploratory report of the tables in `data_dir`; see `write_exploratory_report`."""
    return write_exploratory_report(SupportData.from_dir(spark, data_dir), output_dir)


def write_exploratory_report(d: SupportData, output_dir: str) -> DataFrame:
    """Build the prepared inputs once, write every exploratory table under
    `output_dir` (the top sub-resolution counts and the scorecard also as CSV)
    and return the team SVC shares."""
    out = output_dir.rstrip("/")
    d.materialise(f"{out}/prepared", "team_timecards", "svc_enriched", "svc_coded", "cases_daily")
    for name, df in exploratory_tables(d).items():
        write_table(df.coalesce(1), f"{out}/{name}")
    for name in ("top_subresolution_counts", "team_scorecard"):
        write_csv(d.spark.read.parquet(f"{out}/{name}"), f"{out}/{name}.csv", single_file=True)
    return d.spark.read.parquet(f"{out}/svc_share_by_team")


def exploratory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every exploratory table into a fresh folder under the work folder;
    return the team SVC shares."""
    return run_exploratory_report(spark, data_dir, run_dir(spark, "exploratory_report"))


def svc_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return svc_daily_counts_from(SupportData.from_dir(spark, data_dir).svc_enriched)


def svc_weekly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return svc_weekly_counts_from(SupportData.from_dir(spark, data_dir).svc_enriched)


def setup_fix_share_excluding(spark: SparkSession, data_dir: str) -> DataFrame:
    return setup_fix_share_excluding_from(SupportData.from_dir(spark, data_dir).svc_enriched)


def top_subresolution_counts(spark: SparkSession, data_dir: str, csv_path: str | None = None) -> DataFrame:
    """The top sub-resolutions, also written as CSV to `csv_path` (default: a fresh folder under the work folder)."""
    top = write_once(top_subresolution_counts_from(SupportData.from_dir(spark, data_dir).svc_enriched).coalesce(1), "top-counts")
    write_csv(top, csv_path or run_dir(spark, "top_subresolution_counts"), single_file=True)
    return top


def subresolution_counts_with_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    return subresolution_counts_with_owner_from(SupportData.from_dir(spark, data_dir).svc_enriched)


def platform_admin_count_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    return platform_admin_count_by_team_from(SupportData.from_dir(spark, data_dir).svc_enriched)


def share_by_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    return share_by_resolution_from(SupportData.from_dir(spark, data_dir).svc_enriched)


# -- reference SQL (DuckDB) for the tests ----------------------------------------------------

EXPLORATORY_REPORT_SQL = prepared_sql(share_sql("svc_enriched", "team", "svc_per"))
SVC_DAILY_COUNTS_SQL = prepared_sql("SELECT date, count(*) AS count FROM svc_enriched GROUP BY date")
SETUP_FIX_SHARE_EXCLUDING_SQL = prepared_sql(
    "SELECT team, per FROM shares WHERE team IS NULL OR team NOT IN ('Five Star', 'Pune')",
    f"shares AS ({share_sql('svc_enriched', 'team', 'per', "subresolution = 'Setup Fix'")})",
)
TOP_SUBRESOLUTION_COUNTS_SQL = prepared_sql(
    "SELECT subresolution, total FROM (SELECT *, rank() OVER (ORDER BY total DESC) AS rk FROM counts) WHERE rk <= 10",
    "counts AS (SELECT subresolution, count(*) AS total FROM svc_enriched WHERE subresolution IS NOT NULL "
    "GROUP BY subresolution)",
)
SUBRESOLUTION_COUNTS_WITH_OWNER_SQL = prepared_sql(
    "SELECT DISTINCT e.subresolution, t.total, e.owner "
    "FROM svc_enriched e JOIN totals t ON e.subresolution IS NOT DISTINCT FROM t.subresolution",
    "totals AS (SELECT subresolution, count(*) AS total FROM svc_enriched GROUP BY subresolution)",
)
PLATFORM_ADMIN_COUNT_BY_TEAM_SQL = prepared_sql(
    "SELECT team, count(*) AS total FROM svc_enriched WHERE subresolution = 'Platform Admin' GROUP BY team"
)
SHARE_BY_RESOLUTION_SQL = prepared_sql(share_sql("svc_enriched", "resolution", "per"))
SVC_WEEKLY_COUNTS_SQL = prepared_sql(
    "SELECT CAST(year(date) AS INT) AS year, CAST(floor((dayofyear(date) - 1) / 7) + 1 AS INT) AS week, "
    "count(*) AS count FROM svc_enriched GROUP BY 1, 2"
)
