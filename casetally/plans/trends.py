"""Trend, staffing and workload views beyond the fixed reports: uncoded work,
quarter-on-quarter code changes, per-analyst ratios, L2 workload by month,
distinct owners and daily-volume quantiles, a volume regression and the
hand-off-adjusted ratio."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import UnsupportedOperationException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.functions.dates import floor_month, quarter_start
from casetally.functions.numeric import percent, rate_per_100
from casetally.operators.aggregates import ordered
from casetally.operators.joins import checked_broadcast, null_safe_left_join
from casetally.plans.dashboard import ALL, NOT_CODED, in_latest_month, select_segment
from casetally.plans.prepared import DASHBOARD_FIRST_MONTH, DASHBOARD_UNTIL, SupportData, prepared_sql
from casetally.plans.team_report import IMPLEMENTATION, team_scorecard_from
from casetally.sources.sinks import write_once



def _uncoded():
    """True when a timecard lacks a resolution or a sub-resolution."""
    return F.col("resolution").isNull() | F.col("subresolution").isNull()


def not_coded_share_by_team_from(svc_monthly: DataFrame) -> DataFrame:
    agg = svc_monthly.groupBy("team").agg(
        F.count(F.lit(1)).alias("total"), F.count(F.when(_uncoded(), 1)).alias("not_coded")
    )
    return ordered(agg.withColumn("per", percent(F.col("not_coded"), F.col("total"))), "per", "team")


def recent_not_coded_from(svc_monthly: DataFrame) -> DataFrame:
    """Uncoded timecards of the latest dashboard month, repeated rows kept."""
    rows = in_latest_month(svc_monthly, svc_monthly.where(_uncoded()))
    return rows.select("svc", "analyst", "team", "resolution", "subresolution", "l2")


def quarterly_resolution_change_from(
    svc_monthly: DataFrame,
    segment: str = ALL,
    earlier: tuple[int, int] = (2021, 1),
    later: tuple[int, int] = (2021, 2),
) -> DataFrame:
    """Rows per (resolution, sub-resolution) in two calendar quarters and the change.

    Quarters are (year, quarter number).  Uncoded rows count as Not Coded.
    Both quarters come from one conditional aggregation.
    """
    e = dt.date(earlier[0], 3 * earlier[1] - 2, 1)
    l_ = dt.date(later[0], 3 * later[1] - 2, 1)
    rows = select_segment(svc_monthly, segment).withColumn(
        "subresolution", F.when(_uncoded(), F.lit(NOT_CODED)).otherwise(F.col("subresolution"))
    ).withColumn("_q", quarter_start("month"))
    rows = rows.where(F.col("_q").isin(F.lit(e), F.lit(l_)))
    agg = rows.groupBy("resolution", "subresolution").agg(
        F.count(F.when(F.col("_q") == F.lit(e), 1)).alias("earlier_total"),
        F.count(F.when(F.col("_q") == F.lit(l_), 1)).alias("later_total"),
    )
    return agg.withColumn("change", F.col("later_total") - F.col("earlier_total")).orderBy(
        F.col("change").desc(), F.col("resolution").asc_nulls_last(), "subresolution"
    )


def analyst_monthly_ratio_from(
    case_current: DataFrame, timecard_current: DataFrame, roster: DataFrame,
    first_month: dt.date = DASHBOARD_FIRST_MONTH, until: dt.date = DASHBOARD_UNTIL,
) -> DataFrame:
    """SVCs per 100 cases per rostered analyst and month, from `first_month` up to, but not including, `until`.

    A record counts once however often its analyst is listed: the roster is
    reduced to distinct names and used as a semi-join filter.
    """
    names = checked_broadcast(roster.select("analyst").distinct())

    def monthly(df: DataFrame, name: str) -> DataFrame:
        rows = df.withColumn("month", floor_month("date")).where((F.col("month") >= F.lit(first_month)) & (F.col("month") < F.lit(until)))
        return rows.join(names, "analyst", "left_semi").groupBy("analyst", "month").agg(F.count(F.lit(1)).alias(name))

    cases = monthly(case_current, "total_cases")
    svcs = monthly(timecard_current, "total_svcs")
    return cases.join(svcs, ["analyst", "month"], "left").select(
        "analyst", "month", "total_cases", "total_svcs",
        rate_per_100(F.col("total_svcs"), F.col("total_cases")).alias("ratio"),
    ).orderBy("analyst", "month")


def ratio_by_tenure_from(cases_monthly: DataFrame, svc_monthly: DataFrame, staff_start_dates: DataFrame) -> DataFrame:
    """SVCs per 100 cases by the analysts' full years of service at the start of each month.

    Years are null for analysts without a start date or who start later.  Rows
    are counted per analyst and month before they meet the start dates.
    """

    def by_years(rows: DataFrame, *measures) -> DataFrame:
        counts = rows.groupBy("analyst", "month").agg(F.count(F.lit(1)).alias("_n")).join(staff_start_dates, "analyst", "left")
        full_years = F.floor(F.months_between("month", "startdate") / 12).cast("int")
        years = F.when(F.col("startdate") <= F.col("month"), full_years).alias("years")
        return counts.select(years, "analyst", "_n").groupBy("years").agg(*measures)

    cases = by_years(cases_monthly, F.count_distinct("analyst").alias("analysts"), F.sum("_n").alias("total_cases"))
    svcs = by_years(svc_monthly, F.sum("_n").alias("total_svcs"))
    return null_safe_left_join(cases, svcs, "years").select(
        "years", "analysts", "total_cases", "total_svcs",
        rate_per_100(F.col("total_svcs"), F.col("total_cases")).alias("ratio"),
    ).orderBy(F.col("years").asc_nulls_last())


def assignee_monthly_counts_from(svc_coded: DataFrame) -> DataFrame:
    """Coded timecards per L2 assignee and month, with the share of the month."""
    counts = svc_coded.withColumn("month", floor_month("date")).groupBy("l2", "month").agg(F.count(F.lit(1)).alias("total"))
    totals = counts.groupBy("month").agg(F.sum("total").alias("_month_total"))
    return counts.join(totals, "month").select(
        "l2", "month", "total", percent(F.col("total"), F.col("_month_total")).alias("per")
    ).orderBy("month", F.col("total").desc(), F.col("l2").asc_nulls_last())


def approx_distinct_owners_by_month_from(cases_monthly: DataFrame) -> DataFrame:
    """Distinct case owners per team and month.

    Counted exactly: Spark plans the distinct count as a partial aggregation
    on (team, month, analyst) before the shuffle, so the exchanged set is
    bounded by staff size times months whatever the case volume.  That is as
    cheap as a HyperLogLog sketch here and, unlike one, exact for small teams.
    """
    owners = cases_monthly.groupBy("team", "month").agg(F.count_distinct("analyst").alias("owners"))
    return owners.select("team", "month", F.col("owners").cast("bigint").alias("owners")).orderBy(
        F.col("team").asc_nulls_last(), "month"
    )


def approx_daily_volume_quantiles_from(svc_enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of each team's daily timecard count.

    percentile_approx keeps a bounded sketch per team; with the default
    accuracy its rank error is at most days / 10000.
    """
    daily = svc_enriched.groupBy("team", "date").agg(F.count(F.lit(1)).alias("n"))
    q = daily.groupBy("team").agg(
        F.count(F.lit(1)).alias("days"),
        F.percentile_approx("n", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select(
        "team", "days", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90")
    ).orderBy(F.col("team").asc_nulls_last())


def handoff_adjusted_ratio_from(cases_daily: DataFrame, svc_enriched: DataFrame) -> DataFrame:
    """Team SVCs per 100 cases, plain and with the team's cases raised by its
    Implementation hand-offs (timecards referred to implementation)."""
    card = team_scorecard_from(cases_daily, svc_enriched).select("team", "total_cases", "total_svcs", "svcs_per_100_cases")
    handoffs = svc_enriched.where(F.col("subresolution") == F.lit(IMPLEMENTATION)).groupBy("team").agg(
        F.count(F.lit(1)).alias("handoffs")
    )
    r = handoffs.withColumnRenamed("team", "_t")
    joined = card.join(r, card["team"].eqNullSafe(r["_t"]), "left").drop("_t")
    handed = F.coalesce(F.col("handoffs"), F.lit(0)).cast("bigint")
    adjusted = rate_per_100(F.col("total_svcs"), F.col("total_cases") + handed)
    out = joined.select(
        "team", "total_cases", "total_svcs", handed.alias("handoffs"), "svcs_per_100_cases",
        adjusted.alias("adjusted_svcs_per_100_cases"),
    )
    return out.withColumn("change", F.col("adjusted_svcs_per_100_cases") - F.col("svcs_per_100_cases")).orderBy(
        F.col("svcs_per_100_cases").desc_nulls_last(), F.col("team").asc_nulls_last()
    )


def _analyst_months(d: SupportData) -> DataFrame:
    return analyst_monthly_ratio_from(d.case_current, d.timecard_current, d.roster_teams(False), d.first_month, d.until)


def volume_regression_rows(d: SupportData, level: str = "analyst") -> DataFrame:
    """Monthly rows of (unit, month, svcs, cases, tenure_months) for the regression.

    Units are rostered analysts (``level='analyst'``) or teams.  Months with
    cases but no timecards have 0 SVCs.  Tenure is months from the hire date
    (mean over the team's analysts for teams); units without one drop out.  An
    analyst has one row per month, on however many teams the roster lists them.
    """
    if level == "analyst":
        counts = _analyst_months(d).select("analyst", "month", F.coalesce("total_svcs", F.lit(0)).alias("svcs"), F.col("total_cases").alias("cases"))
    else:
        c = d.cases_monthly.where(F.col("team").isNotNull()).groupBy("team", "analyst", "month").agg(F.count(F.lit(1)).alias("cases"))
        s = d.svc_monthly.groupBy("team", "analyst", "month").agg(F.count(F.lit(1)).alias("svcs"))
        counts = c.join(s, ["team", "analyst", "month"], "left").fillna(0, ["svcs"])
    start = d.staff_start_dates.where(F.col("startdate").isNotNull()).groupBy("analyst").agg(F.min("startdate").alias("startdate"))
    with_tenure = counts.join(start, "analyst").withColumn("tenure_months", F.months_between("month", "startdate"))
    if level == "analyst":
        return with_tenure.select(F.col("analyst").alias("unit"), "month", "svcs", "cases", "tenure_months")
    return with_tenure.groupBy("team", "month").agg(
        F.sum("svcs").alias("svcs"), F.sum("cases").alias("cases"), F.avg("tenure_months").alias("tenure_months")
    ).select(F.col("team").alias("unit"), "month", "svcs", "cases", "tenure_months")


def svc_volume_regression_from(d: SupportData, level: str = "analyst") -> DataFrame:
    """Least-squares fit of monthly SVC volume on case volume and tenure.

    Fitted with Spark ML's distributed linear regression; returns one row per
    term (intercept, cases, tenure_months) with its estimate, standard error
    and t value, and the fit's R², RMSE and row count on every row.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    # The fit and its summary read the rows several times; there is one for each unit and month.
    rows = write_once(volume_regression_rows(d, level).dropna(subset=["svcs", "cases", "tenure_months"]), "regression-rows")
    features = VectorAssembler(inputCols=["cases", "tenure_months"], outputCol="features").transform(
        rows.withColumn("label", F.col("svcs").cast("double"))
    )
    model = LinearRegression(featuresCol="features", labelCol="label", solver="normal").fit(features)
    summary = model.summary
    terms = ["cases", "tenure_months", "intercept"]
    estimates = list(model.coefficients) + [model.intercept]
    try:
        errors, tvalues = list(summary.coefficientStandardErrors), list(summary.tValues)
    except UnsupportedOperationException:  # the inputs are collinear
        errors, tvalues = [None] * 3, [None] * 3
    result = [
        (level, t, float(e), None if se is None else float(se), None if tv is None else float(tv),
         float(summary.r2), float(summary.rootMeanSquaredError), int(summary.numInstances))
        for t, e, se, tv in zip(terms, estimates, errors, tvalues)
    ]
    schema = "level string, term string, estimate double, std_error double, t_value double, r2 double, rmse double, n bigint"
    return d.spark.createDataFrame(result, schema)


# -- path-level entry points ---------------------------------------------------------------------


def not_coded_share_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    return not_coded_share_by_team_from(SupportData.from_dir(spark, data_dir).svc_monthly)


def recent_not_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncoded timecards of the latest dashboard month; the prepared timecards are computed once and read twice."""
    return recent_not_coded_from(write_once(SupportData.from_dir(spark, data_dir).svc_monthly, "svc-monthly"))


def quarterly_resolution_change(
    spark: SparkSession, data_dir: str, segment: str = ALL, earlier: tuple[int, int] = (2021, 1), later: tuple[int, int] = (2021, 2)
) -> DataFrame:
    return quarterly_resolution_change_from(SupportData.from_dir(spark, data_dir).svc_monthly, segment, earlier, later)


def analyst_monthly_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return _analyst_months(SupportData.from_dir(spark, data_dir))


def ratio_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    d = SupportData.from_dir(spark, data_dir)
    return ratio_by_tenure_from(d.cases_monthly, d.svc_monthly, d.staff_start_dates)


def assignee_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return assignee_monthly_counts_from(SupportData.from_dir(spark, data_dir).svc_coded)


def approx_distinct_owners_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_owners_by_month_from(SupportData.from_dir(spark, data_dir).cases_monthly)


def approx_daily_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_daily_volume_quantiles_from(SupportData.from_dir(spark, data_dir).svc_enriched)


def handoff_adjusted_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    d = SupportData.from_dir(spark, data_dir)
    return handoff_adjusted_ratio_from(d.cases_daily, d.svc_enriched)


def svc_volume_regression(spark: SparkSession, data_dir: str, level: str = "analyst") -> DataFrame:
    return svc_volume_regression_from(SupportData.from_dir(spark, data_dir), level)


# -- reference SQL (DuckDB) for the tests ----------------------------------------------------

APPROX_DISTINCT_OWNERS_BY_MONTH_SQL = prepared_sql(
    "SELECT team, month, count(DISTINCT analyst) AS owners FROM cases_monthly GROUP BY team, month"
)
NOT_CODED_SHARE_BY_TEAM_SQL = prepared_sql(
    """
SELECT team, total, not_coded, CAST(not_coded AS DOUBLE) / total * 100 AS per
FROM (SELECT team, count(*) AS total,
             count(*) FILTER (WHERE resolution IS NULL OR subresolution IS NULL) AS not_coded
      FROM svc_monthly GROUP BY team)"""
)
RECENT_NOT_CODED_SQL = prepared_sql(
    """
SELECT svc, analyst, team, resolution, subresolution, l2 FROM svc_monthly
WHERE month = (SELECT max(month) FROM svc_monthly) AND (resolution IS NULL OR subresolution IS NULL)"""
)
ASSIGNEE_MONTHLY_COUNTS_SQL = prepared_sql(
    """
SELECT l2, month, total, CAST(total AS DOUBLE) / sum(total) OVER (PARTITION BY month) * 100 AS per
FROM (SELECT l2, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS total FROM svc_coded GROUP BY 1, 2)"""
)
ANALYST_MONTHLY_RATIO_SQL = prepared_sql(
    """
SELECT c.analyst, c.month, c.total_cases, s.total_svcs,
       round_even(CAST(s.total_svcs AS DOUBLE) / c.total_cases * 100, 3) AS ratio
FROM c LEFT JOIN s ON c.analyst = s.analyst AND c.month = s.month""",
    """
rostered AS (SELECT DISTINCT analyst FROM roster_teams),
c AS (SELECT analyst, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS total_cases FROM case_current
      WHERE analyst IN (SELECT analyst FROM rostered)
        AND date_trunc('month', date) BETWEEN DATE '2020-08-01' AND DATE '2021-06-01' GROUP BY 1, 2),
s AS (SELECT analyst, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS total_svcs FROM timecard_current
      WHERE analyst IN (SELECT analyst FROM rostered)
        AND date_trunc('month', date) BETWEEN DATE '2020-08-01' AND DATE '2021-06-01' GROUP BY 1, 2)""",
)
RATIO_BY_TENURE_SQL = prepared_sql(
    """
SELECT c.years, c.analysts, c.total_cases, s.total_svcs,
       round_even(CAST(s.total_svcs AS DOUBLE) / c.total_cases * 100, 3) AS ratio
FROM c LEFT JOIN s ON c.years IS NOT DISTINCT FROM s.years""",
    """
served AS (
  SELECT analyst, month, startdate, CASE WHEN startdate <= month THEN
    CAST(year(month) - year(startdate) - CASE WHEN (month(month), day(month)) < (month(startdate), day(startdate)) THEN 1 ELSE 0 END AS INT)
    END AS years
  FROM (SELECT DISTINCT month FROM cases_monthly UNION SELECT DISTINCT month FROM svc_monthly), staff_start_dates),
c AS (SELECT years, count(DISTINCT analyst) AS analysts, count(*) AS total_cases
      FROM cases_monthly LEFT JOIN served USING (analyst, month) GROUP BY years),
s AS (SELECT years, count(*) AS total_svcs FROM svc_monthly LEFT JOIN served USING (analyst, month) GROUP BY years)""",
)
QUARTERLY_RESOLUTION_CHANGE_SQL = prepared_sql(
    """
SELECT resolution, subresolution, earlier_total, later_total, later_total - earlier_total AS change
FROM (SELECT resolution, subresolution,
             count(*) FILTER (WHERE quarter = DATE '2021-01-01') AS earlier_total,
             count(*) FILTER (WHERE quarter = DATE '2021-04-01') AS later_total
      FROM (SELECT resolution,
                   CASE WHEN resolution IS NULL OR subresolution IS NULL THEN 'Not Coded' ELSE subresolution END
                     AS subresolution,
                   CAST(date_trunc('quarter', month) AS DATE) AS quarter
            FROM svc_monthly)
      WHERE quarter IN (DATE '2021-01-01', DATE '2021-04-01')
      GROUP BY 1, 2)"""
)
