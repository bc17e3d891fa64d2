"""The team performance report: per-team scorecard, month-number tables,
sub-resolution pivots and the L2 workload tables.

Inputs are the prepared tables of `SupportData`: timecards of the team report
(`svc_enriched`), coded timecards (`svc_coded`) and cases by day
(`cases_daily`).  `run_team_report` builds those once and writes every table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casetally.functions.dates import floor_month
from casetally.functions.numeric import rate_per_100
from casetally.operators.aggregates import count_by, ordered, pivot_counts, row_total, share_by, top_n_with_ties
from casetally.plans.dashboard import ALL, NOT_CODED, select_segment
from casetally.plans.prepared import SupportData, prepared_sql, share_sql
from casetally.sources.locations import run_dir
from casetally.sources.sinks import write_table

IMPLEMENTATION = "Implementation"
PLATFORM_ADMIN = "Platform Admin"
SETUP_FIX = "Setup Fix"
# Month numbers of the month-name pivot, August to December.
REPORT_MONTHS = (8, 9, 10, 11, 12)


def _null_safe_join(left: DataFrame, right: DataFrame, key: str, how: str = "left") -> DataFrame:
    r = right.withColumnRenamed(key, "_key")
    return left.join(r, left[key].eqNullSafe(r["_key"]), how).drop("_key")


# -- team counts and shares ------------------------------------------------------------


def case_share_by_team_from(cases_daily: DataFrame) -> DataFrame:
    return ordered(share_by(cases_daily, "team", "case_per"), "case_per", "team")


def case_count_by_team_from(cases_daily: DataFrame) -> DataFrame:
    return ordered(count_by(cases_daily, "team", "case_total"), "case_total", "team")


def svc_count_by_team_from(svc_enriched: DataFrame) -> DataFrame:
    return ordered(count_by(svc_enriched, "team", "svc_total"), "svc_total", "team")


def svc_share_by_team_from(svc_enriched: DataFrame) -> DataFrame:
    return ordered(share_by(svc_enriched, "team", "svc_per"), "svc_per", "team")


def team_scorecard_from(cases_daily: DataFrame, svc_enriched: DataFrame) -> DataFrame:
    """Cases, SVCs, their shares and SVCs per 100 cases for every team with cases.

    Shares are taken before the join, so a team with SVCs and no cases still
    counts in the SVC denominator.
    """
    cases = share_by(cases_daily, "team", "case_percentage", count_name="total_cases")
    svcs = share_by(svc_enriched, "team", "svc_percentage", count_name="total_svcs")
    joined = _null_safe_join(cases, svcs, "team")
    out = joined.select(
        "team",
        "total_cases",
        "total_svcs",
        "case_percentage",
        "svc_percentage",
        rate_per_100(F.col("total_svcs"), F.col("total_cases")).alias("svcs_per_100_cases"),
    )
    return ordered(out, "svcs_per_100_cases", "team")


# -- month numbers -----------------------------------------------------------------------


def svc_by_month_number_from(svc_enriched: DataFrame, segment: str = ALL) -> DataFrame:
    rows = select_segment(svc_enriched, segment).withColumn("month", F.month("date"))
    return count_by(rows, "month", "svc_total").orderBy("month")


def cases_by_month_number_from(cases_daily: DataFrame, segment: str = ALL) -> DataFrame:
    rows = select_segment(cases_daily, segment).withColumn("month", F.month("date"))
    return count_by(rows, "month", "case_total").orderBy("month")


def ratio_by_month_number_from(cases_daily: DataFrame, svc_enriched: DataFrame, segment: str = ALL) -> DataFrame:
    cases = cases_by_month_number_from(cases_daily, segment)
    svcs = svc_by_month_number_from(svc_enriched, segment)
    return (
        cases.join(svcs, "month", "left")
        .select(
            "month",
            F.col("case_total").alias("total_cases"),
            F.col("svc_total").alias("total_svcs"),
            rate_per_100(F.col("svc_total"), F.col("case_total")).alias("ratio"),
        )
        .orderBy("month")
    )


def _coded_or_not(df: DataFrame) -> DataFrame:
    return df.withColumn("subresolution", F.coalesce(F.col("subresolution"), F.lit(NOT_CODED)))


def subresolution_by_month_name_from(svc_enriched: DataFrame, months: Sequence[int] = REPORT_MONTHS) -> DataFrame:
    """Timecards per sub-resolution for the given month numbers, one column per
    lower-case month name, zero-filled, with their total.

    Every sub-resolution appears, even one seen only in other months.
    """
    names = [_month_name(m) for m in months]
    wide = pivot_counts(_coded_or_not(svc_enriched), ["subresolution"], F.month("date"), list(months), names)
    return row_total(wide, names, "total").orderBy("subresolution")


def _month_name(m: int) -> str:
    from casetally.functions.dates import MONTH_NAMES

    return MONTH_NAMES[m - 1]


def team_subresolution_by_month_from(svc_enriched: DataFrame, team: str = "Enterprise") -> DataFrame:
    """One team's timecards per sub-resolution and month number, wide and zero-filled.

    Columns month_N exist for the month numbers that occur (at most twelve, so
    the list is collected to name the columns).
    """
    rows = _coded_or_not(select_segment(svc_enriched, team)).withColumn("_m", F.month("date"))
    present = sorted(r[0] for r in rows.select("_m").distinct().collect() if r[0] is not None)
    return pivot_counts(rows, ["subresolution"], "_m", present, [f"month_{m}" for m in present]).orderBy(
        "subresolution"
    )


# -- code-specific and workload tables ------------------------------------------------------


def code_count_by_team_from(svc_enriched: DataFrame, code: str) -> DataFrame:
    return count_by(svc_enriched.where(F.col("subresolution") == F.lit(code)), "team", "total")


def implementation_count_by_team_from(svc_enriched: DataFrame) -> DataFrame:
    return code_count_by_team_from(svc_enriched, IMPLEMENTATION).orderBy(F.col("total").desc(), "team")


def assignee_share_from(svc_coded: DataFrame) -> DataFrame:
    return ordered(share_by(svc_coded, "l2", "svc_per"), "svc_per", "l2")


def assignee_count_from(svc_coded: DataFrame) -> DataFrame:
    return ordered(count_by(svc_coded, "l2", "total"), "total", "l2")


def share_by_owner_from(rows: DataFrame) -> DataFrame:
    return ordered(share_by(rows, "owner", "per"), "per", "owner")


def top_subresolutions_max_month_from(svc_enriched: DataFrame, n: int = 10) -> DataFrame:
    """Top ten sub-resolutions by count in the greatest year and the greatest
    month number, the two maxima taken independently; ties kept."""
    by_month = svc_enriched.groupBy(F.year("date").alias("_y"), F.month("date").alias("_m"), "subresolution").agg(
        F.count(F.lit(1)).alias("total")
    )
    # The maxima are taken over the counts, so the timecards are planned once.
    everything = Window.partitionBy()
    latest = by_month.withColumns({"_last_y": F.max("_y").over(everything), "_last_m": F.max("_m").over(everything)})
    rows = latest.where((F.col("_y") == F.col("_last_y")) & (F.col("_m") == F.col("_last_m")) & F.col("subresolution").isNotNull())
    return ordered(top_n_with_ties(rows.select("subresolution", "total"), "total", n), "total", "subresolution")


def svc_subtotals_from(svc_enriched: DataFrame) -> DataFrame:
    """Timecards by team, owning group and month, with the subtotal of every combination of these.

    ``all_teams``, ``all_owners`` and ``all_months`` mark what is summed over,
    which tells a subtotal from timecards without an owner.  The timecards are
    counted once; the subtotals come from those counts.
    """
    levels = {"team": "all_teams", "owner": "all_owners", "month": "all_months"}
    counts = svc_enriched.groupBy("team", "owner", floor_month("date").alias("month")).agg(F.count(F.lit(1)).alias("_n"))
    summed_over = [(F.grouping(level) == 1).alias(name) for level, name in levels.items()]
    subtotals = counts.cube(*levels).agg(*summed_over, F.sum("_n").alias("total"))
    return subtotals.select(*levels, *levels.values(), "total").orderBy(
        *[F.desc(name) for name in levels.values()], *[F.col(level).asc_nulls_last() for level in levels]
    )


# -- the report job -----------------------------------------------------------------------


def team_report_tables(d: SupportData) -> dict[str, DataFrame]:
    """Every table of the team report, keyed by name."""
    enriched, coded, cases = d.svc_enriched, d.svc_coded, d.cases_daily
    return {
        "team_scorecard": team_scorecard_from(cases, enriched),
        "case_share_by_team": case_share_by_team_from(cases),
        "case_count_by_team": case_count_by_team_from(cases),
        "svc_count_by_team": svc_count_by_team_from(enriched),
        "svc_share_by_team": svc_share_by_team_from(enriched),
        "ratio_by_month_number_all": ratio_by_month_number_from(cases, enriched, ALL),
        "ratio_by_month_number_enterprise": ratio_by_month_number_from(cases, enriched, "Enterprise"),
        "subresolution_by_month_name": subresolution_by_month_name_from(enriched),
        "team_subresolution_by_month": team_subresolution_by_month_from(enriched, "Enterprise"),
        "implementation_count_by_team": implementation_count_by_team_from(enriched),
        "assignee_share": assignee_share_from(coded),
        "assignee_count": assignee_count_from(coded),
        "share_by_owner": share_by_owner_from(enriched),
        "top_subresolutions_max_month": top_subresolutions_max_month_from(enriched),
    }


def run_team_report(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write the team report of the tables in `data_dir`; see `write_team_report`."""
    return write_team_report(SupportData.from_dir(spark, data_dir), output_dir)


def write_team_report(d: SupportData, output_dir: str) -> DataFrame:
    """Build the prepared inputs once, write every report table under
    `output_dir`, and return the scorecard."""
    out = output_dir.rstrip("/")
    d.materialise(f"{out}/prepared", "team_timecards", "svc_enriched", "svc_coded", "cases_daily")
    for name, df in team_report_tables(d).items():
        write_table(df.coalesce(1), f"{out}/{name}")
    return d.spark.read.parquet(f"{out}/team_scorecard")


# -- path-level entry points ------------------------------------------------------------------


def team_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every team report table into a fresh folder under the work folder;
    return the scorecard."""
    return run_team_report(spark, data_dir, run_dir(spark, "team_report"))


def team_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    d = SupportData.from_dir(spark, data_dir)
    return team_scorecard_from(d.cases_daily, d.svc_enriched)


def svc_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    return svc_subtotals_from(SupportData.from_dir(spark, data_dir).svc_enriched)


def case_share_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    return case_share_by_team_from(SupportData.from_dir(spark, data_dir).cases_daily)


def case_count_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    return case_count_by_team_from(SupportData.from_dir(spark, data_dir).cases_daily)


def svc_count_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    return svc_count_by_team_from(SupportData.from_dir(spark, data_dir).svc_enriched)


def svc_share_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    return svc_share_by_team_from(SupportData.from_dir(spark, data_dir).svc_enriched)


def svc_by_month_number(spark: SparkSession, data_dir: str, segment: str = ALL) -> DataFrame:
    return svc_by_month_number_from(SupportData.from_dir(spark, data_dir).svc_enriched, segment)


def cases_by_month_number(spark: SparkSession, data_dir: str, segment: str = ALL) -> DataFrame:
    return cases_by_month_number_from(SupportData.from_dir(spark, data_dir).cases_daily, segment)


def ratio_by_month_number(spark: SparkSession, data_dir: str, segment: str = ALL) -> DataFrame:
    d = SupportData.from_dir(spark, data_dir)
    return ratio_by_month_number_from(d.cases_daily, d.svc_enriched, segment)


def subresolution_by_month_name(spark: SparkSession, data_dir: str, months: Sequence[int] = REPORT_MONTHS) -> DataFrame:
    return subresolution_by_month_name_from(SupportData.from_dir(spark, data_dir).svc_enriched, months)


def team_subresolution_by_month(spark: SparkSession, data_dir: str, team: str = "Enterprise") -> DataFrame:
    return team_subresolution_by_month_from(SupportData.from_dir(spark, data_dir).svc_enriched, team)


def implementation_count_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    return implementation_count_by_team_from(SupportData.from_dir(spark, data_dir).svc_enriched)


def assignee_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return assignee_share_from(SupportData.from_dir(spark, data_dir).svc_coded)


def assignee_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return assignee_count_from(SupportData.from_dir(spark, data_dir).svc_coded)


def share_by_owner(spark: SparkSession, data_dir: str, source: str = "svc_enriched") -> DataFrame:
    """Owner shares over the team report's timecards, or over the snapshot when
    `source` is 'snapshot_export'."""
    d = SupportData.from_dir(spark, data_dir)
    rows = d.snapshot if source == "snapshot_export" else d.svc_enriched
    return share_by_owner_from(rows)


def top_subresolutions_max_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_subresolutions_max_month_from(SupportData.from_dir(spark, data_dir).svc_enriched)


# -- reference SQL (DuckDB) for the tests ----------------------------------------------------

CASE_SHARE_BY_TEAM_SQL = prepared_sql(share_sql("cases_daily", "team", "case_per"))
CASE_COUNT_BY_TEAM_SQL = prepared_sql("SELECT team, count(*) AS case_total FROM cases_daily GROUP BY team")
SVC_COUNT_BY_TEAM_SQL = prepared_sql("SELECT team, count(*) AS svc_total FROM svc_enriched GROUP BY team")
SVC_SHARE_BY_TEAM_SQL = prepared_sql(share_sql("svc_enriched", "team", "svc_per"))

TEAM_SCORECARD_SQL = prepared_sql(
    """
SELECT cc.team, cc.total_cases, sc.total_svcs, cs.case_per AS case_percentage, ss.svc_per AS svc_percentage,
       round_even(CAST(sc.total_svcs AS DOUBLE) / cc.total_cases * 100, 3) AS svcs_per_100_cases
FROM cc JOIN cs ON cc.team IS NOT DISTINCT FROM cs.team
LEFT JOIN sc ON cc.team IS NOT DISTINCT FROM sc.team
LEFT JOIN ss ON cc.team IS NOT DISTINCT FROM ss.team""",
    f"""
cc AS (SELECT team, count(*) AS total_cases FROM cases_daily GROUP BY team),
cs AS ({share_sql("cases_daily", "team", "case_per")}),
sc AS (SELECT team, count(*) AS total_svcs FROM svc_enriched GROUP BY team),
ss AS ({share_sql("svc_enriched", "team", "svc_per")})""",
)
TEAM_REPORT_SQL = TEAM_SCORECARD_SQL

SVC_BY_MONTH_NUMBER_SQL = prepared_sql(
    "SELECT CAST(month(date) AS INT) AS month, count(*) AS svc_total FROM svc_enriched GROUP BY 1"
)
CASES_BY_MONTH_NUMBER_SQL = prepared_sql(
    "SELECT CAST(month(date) AS INT) AS month, count(*) AS case_total FROM cases_daily GROUP BY 1"
)
RATIO_BY_MONTH_NUMBER_SQL = prepared_sql(
    """
SELECT c.month, c.case_total AS total_cases, s.svc_total AS total_svcs,
       round_even(CAST(s.svc_total AS DOUBLE) / c.case_total * 100, 3) AS ratio
FROM c LEFT JOIN s ON c.month = s.month""",
    """
c AS (SELECT CAST(month(date) AS INT) AS month, count(*) AS case_total FROM cases_daily GROUP BY 1),
s AS (SELECT CAST(month(date) AS INT) AS month, count(*) AS svc_total FROM svc_enriched GROUP BY 1)""",
)

SUBRESOLUTION_BY_MONTH_NAME_SQL = prepared_sql(
    """
SELECT subresolution, august, september, october, november, december,
       august + september + october + november + december AS total
FROM (SELECT coalesce(subresolution, 'Not Coded') AS subresolution,
             count(*) FILTER (WHERE month(date) = 8) AS august,
             count(*) FILTER (WHERE month(date) = 9) AS september,
             count(*) FILTER (WHERE month(date) = 10) AS october,
             count(*) FILTER (WHERE month(date) = 11) AS november,
             count(*) FILTER (WHERE month(date) = 12) AS december
      FROM svc_enriched GROUP BY 1)"""
)

TEAM_SUBRESOLUTION_BY_MONTH_SQL = prepared_sql(
    "SELECT coalesce(subresolution, 'Not Coded') AS subresolution, "
    + ", ".join(f"count(*) FILTER (WHERE month(date) = {m}) AS month_{m}" for m in range(1, 13))
    + " FROM svc_enriched WHERE team = 'Enterprise' GROUP BY 1"
)

IMPLEMENTATION_COUNT_BY_TEAM_SQL = prepared_sql(
    "SELECT team, count(*) AS total FROM svc_enriched WHERE subresolution = 'Implementation' GROUP BY team"
)
ASSIGNEE_SHARE_SQL = prepared_sql(share_sql("svc_coded", "l2", "svc_per"))
ASSIGNEE_COUNT_SQL = prepared_sql("SELECT l2, count(*) AS total FROM svc_coded GROUP BY l2")
SHARE_BY_OWNER_SQL = prepared_sql(share_sql("svc_enriched", "owner", "per"))

TOP_SUBRESOLUTIONS_MAX_MONTH_SQL = prepared_sql(
    "SELECT subresolution, total FROM (SELECT *, rank() OVER (ORDER BY total DESC) AS rk FROM counts) WHERE rk <= 10",
    """
counts AS (SELECT subresolution, count(*) AS total FROM svc_enriched
           WHERE subresolution IS NOT NULL
             AND year(date) = (SELECT max(year(date)) FROM svc_enriched)
             AND month(date) = (SELECT max(month(date)) FROM svc_enriched)
           GROUP BY subresolution)""",
)
SVC_SUBTOTALS_SQL = prepared_sql(
    """
SELECT team, owner, month, grouping(team) = 1 AS all_teams, grouping(owner) = 1 AS all_owners, grouping(month) = 1 AS all_months,
       count(*) AS total
FROM (SELECT team, owner, CAST(date_trunc('month', date) AS DATE) AS month FROM svc_enriched)
GROUP BY CUBE (team, owner, month)"""
)
