"""Staffing views: how far a team's ratio depends on who is on it, lasting
changes of case load, and roster names for misspelled owners."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casetally.operators.joins import checked_broadcast
from casetally.plans.prepared import DASHBOARD_FIRST_MONTH, DASHBOARD_UNTIL, SupportData
from casetally.sources.lookups import listed_analysts


def team_ratio_ranges_from(cases_monthly: DataFrame, svc_monthly: DataFrame, draws: int = 10_000) -> DataFrame:
    """Each team's SVCs per 100 cases, and the middle 95% of what random draws of its analysts give.

    A draw takes as many analysts as the team has, with replacement, each with
    all their records (a bootstrap).  Hashes of team, draw and place pick them
    from the analysts in order of their names, so reruns agree.  The records are
    counted per analyst first; only those counts are drawn from.
    """
    counted = lambda rows, cases: rows.where(F.col("team").isNotNull()).groupBy("team", "analyst").agg(
        F.count(F.lit(1)).alias("cases" if cases else "svcs"), F.lit(0).cast("long").alias("svcs" if cases else "cases")
    )
    per_analyst = counted(cases_monthly, True).unionByName(counted(svc_monthly, False)).groupBy("team", "analyst")
    per_analyst = per_analyst.agg(F.sum("cases").alias("cases"), F.sum("svcs").alias("svcs"))
    teams = per_analyst.groupBy("team").agg(
        F.count(F.lit(1)).alias("analysts"), F.sum("cases").alias("cases"), F.sum("svcs").alias("svcs"),
        F.array_sort(F.collect_list(F.struct("analyst", "cases", "svcs"))).alias("staff"),
    ).where("cases > 0")

    def add(total: Column, place: Column) -> Column:
        one = F.get("staff", F.pmod(F.xxhash64("team", "draw", place), F.col("analysts")).cast("int"))
        return F.struct((total["cases"] + one["cases"]).alias("cases"), (total["svcs"] + one["svcs"]).alias("svcs"))

    nothing = F.struct(F.lit(0).cast("long").alias("cases"), F.lit(0).cast("long").alias("svcs"))
    places = F.sequence(F.lit(1).cast("long"), F.col("analysts"))
    drawn = teams.withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(draws)))).withColumn("drawn", F.aggregate(places, nothing, add))
    ratio = lambda c: F.try_divide(F.col(f"{c}svcs").cast("double"), F.col(f"{c}cases").cast("double")) * 100
    return drawn.groupBy("team").agg(
        F.first("analysts").alias("analysts"), F.first(ratio("")).alias("ratio"), F.percentile(ratio("drawn."), F.array(F.lit(0.025), F.lit(0.975))).alias("range")
    ).select("team", "analysts", "ratio", F.get("range", 0).alias("low"), F.get("range", 1).alias("high")).orderBy("team")


def level_runs(counts: np.ndarray) -> list[tuple[int, int]]:
    """Cut a series into runs (start, end) at the least cost; of equal costs, into the fewest.

    The cost is the squared distance of all values from their run's mean, plus
    three times the noise variance times ln(n) for every run.  Half the mean
    squared step between neighbours estimates the noise.
    """
    n = len(counts)
    noise = float(np.mean(np.diff(counts) ** 2)) / 2 if n > 1 else 0.0
    penalty = 3 * noise * np.log(n)
    sums, squares = np.concatenate([[0.0], np.cumsum(counts)]), np.concatenate([[0.0], np.cumsum(counts**2)])
    cost, runs, cut = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for end in range(1, n + 1):
        length = np.arange(end, 0, -1)
        spread = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / length
        total = cost[:end] + np.maximum(spread, 0) + penalty
        equal = np.flatnonzero(total <= total.min() + 1e-9 * (1 + squares[-1]))
        start = equal[np.argmin(runs[equal])]
        cost[end], runs[end], cut[end] = total[start], runs[start] + 1, start
    found, end = [], n
    while end:
        start = int(cut[end])
        found.append((start, end))
        end = start
    return found[::-1]


def case_level_shifts_from(cases_daily: DataFrame, first_day: dt.date = DASHBOARD_FIRST_MONTH, until: dt.date = DASHBOARD_UNTIL) -> DataFrame:
    """Runs of weeks in which a team's case load kept one level, and the change from run to run.

    Weeks begin on Monday; those wholly from `first_day` up to, but not
    including, `until` count.  Records are counted per team and week, and each
    team's short series is cut on its own (`level_runs`).
    """
    week = F.trunc("date", "week")
    weekly = cases_daily.groupBy("team", week.alias("week")).agg(F.count(F.lit(1)).alias("n"))
    weekly = weekly.where((F.col("week") >= F.lit(first_day)) & (F.date_add("week", 7) <= F.lit(until)))
    monday = first_day + dt.timedelta(days=-first_day.weekday() % 7)
    weeks = max(0, (until - monday).days // 7)

    def cut(group: pa.Table) -> pa.Table:
        counts = np.zeros(weeks)
        for day, n in zip(group.column("week").to_pylist(), group.column("n").to_pylist()):
            counts[(day - monday).days // 7] = n
        runs = level_runs(counts)
        means = [float(counts[s:e].sum()) / (e - s) for s, e in runs]
        return pa.table({
            "team": pa.array([group.column("team")[0].as_py()] * len(runs), pa.string()),
            "first_week": pa.array([monday + dt.timedelta(weeks=s) for s, _ in runs], pa.date32()),
            "last_week": pa.array([monday + dt.timedelta(weeks=e - 1) for _, e in runs], pa.date32()),
            "mean": pa.array(means, pa.float64()),
            "change": pa.array([None, *[b - a for a, b in zip(means, means[1:])]], pa.float64()),
        })

    schema = "team string, first_week date, last_week date, mean double, change double"
    return weekly.groupBy("team").applyInArrow(cut, schema).orderBy(F.col("team").asc_nulls_last(), "first_week")


def roster_name_suggestions_from(case_current: DataFrame, timecard_current: DataFrame, roster: DataFrame, max_edits: int = 2) -> DataFrame:
    """For owner names that the roster doesn't list, the roster names at most `max_edits` characters away.

    Case and runs of white space make no difference.  The nearest names are
    kept, ties included, with the cases and timecards under the unmatched name.

    A roster name is cut into one piece more than there may be edits.  One piece
    then survives in any name near enough, moved by at most as many places.  So
    names meet in a join on pieces, and only those that share one are compared.
    """
    counted = lambda rows, name: rows.where(F.col("analyst").isNotNull()).groupBy("analyst").agg(F.count(F.lit(1)).alias(name))
    owners = counted(case_current, "cases").join(counted(timecard_current, "svcs"), "analyst", "full").fillna(0, ["cases", "svcs"])
    names = listed_analysts(roster).select("analyst").distinct()
    unmatched = owners.join(checked_broadcast(names), "analyst", "left_anti")
    plain = lambda c: F.regexp_replace(F.lower(c), r"\s+", " ")
    pieces = max_edits + 1
    numbered = F.explode(F.sequence(F.lit(0), F.lit(max_edits)))
    start = F.floor(F.col("length") * F.col("piece") / pieces).cast("int")
    size = F.floor(F.col("length") * (F.col("piece") + 1) / pieces).cast("int") - start

    listed = names.select(F.col("analyst").alias("suggestion"), plain("analyst").alias("right"))
    listed = listed.withColumns({"length": F.length("right"), "piece": numbered}).withColumn("text", F.substring("right", start + 1, size))
    near = lambda c: F.sequence(c - max_edits, c + max_edits)
    asked = unmatched.select("analyst", plain("analyst").alias("left"))
    asked = asked.withColumn("length", F.explode(near(F.length("left")))).where("length >= 0").withColumn("piece", numbered)
    asked = asked.withColumn("at", F.explode(near(start))).where("at >= 0").withColumn("text", F.substring("left", F.col("at") + 1, size))
    pairs = asked.drop("at").distinct().join(checked_broadcast(listed), ["length", "piece", "text"])
    pairs = pairs.select("analyst", "suggestion", "left", "right").distinct().withColumn("edits", F.levenshtein("left", "right", max_edits))
    nearest = F.min("edits").over(Window.partitionBy("analyst"))
    best = pairs.where("edits >= 0").withColumn("nearest", nearest).where("edits = nearest")
    return best.join(unmatched, "analyst").select("analyst", "suggestion", "edits", "cases", "svcs").orderBy("analyst", "suggestion")


# -- path-level entry points ---------------------------------------------------------------------


def team_ratio_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    d = SupportData.from_dir(spark, data_dir)
    return team_ratio_ranges_from(d.cases_monthly, d.svc_monthly)


def case_level_shifts(spark: SparkSession, data_dir: str, first_day: dt.date = DASHBOARD_FIRST_MONTH, until: dt.date = DASHBOARD_UNTIL) -> DataFrame:
    return case_level_shifts_from(SupportData.from_dir(spark, data_dir).cases_daily, first_day, until)


def roster_name_suggestions(spark: SparkSession, data_dir: str, max_edits: int = 2) -> DataFrame:
    d = SupportData.from_dir(spark, data_dir)
    return roster_name_suggestions_from(d.case_current, d.timecard_current, d.roster, max_edits)
