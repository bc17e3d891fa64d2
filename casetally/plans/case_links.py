"""Timecards linked to cases.  The exports carry no link between them, so a
timecard is taken to belong to its analyst's latest case at that time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casetally.operators.joins import checked_broadcast
from casetally.plans.prepared import SupportData, prepared_sql
from casetally.sources.sinks import write_once

# Largest number of analysts' days to send to every executor, about three years of 1,000 analysts.
BROADCAST_DAYS = 1_000_000


def timecard_latest_case_from(timecard_current: DataFrame, case_current: DataFrame) -> DataFrame:
    """Each timecard with the latest case of the same analyst on or before its date.

    Of several cases on that day, the greatest number counts.  ``days`` is the
    time between the two; it and the case are null when none qualifies.

    Both tables are reduced to one row per analyst and day before they meet.  In
    that sorted union the last case is carried forward, so even an analyst with
    a tenth of all records makes only as many rows as there are days.  The
    timecards stay where they are when these rows are few enough to broadcast.
    """
    dated = ["analyst", "date"]
    known = lambda df: df.dropna(subset=dated)
    cases = known(case_current).where(F.col("case_number").isNotNull()).groupBy(*dated).agg(F.max("case_number").alias("case_number"))
    case = F.struct("case_number", F.col("date").alias("case_date")).alias("case")
    asked = known(timecard_current).select(*dated).distinct().withColumn("asked", F.lit(True))
    days = cases.select(*dated, case).unionByName(asked, allowMissingColumns=True)
    carried = F.last("case", ignorenulls=True).over(Window.partitionBy("analyst").orderBy("date"))
    found = days.withColumn("case", carried).where("asked").select(*dated, "case.*")
    found = checked_broadcast(write_once(found, "latest-cases"), BROADCAST_DAYS)
    return timecard_current.join(found, dated, "left").select(
        "export_file", "line_no", "svc", "analyst", "date", "case_number", "case_date", F.date_diff("date", "case_date").alias("days")
    )


def timecard_latest_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current timecard with its analyst's latest case at that time; the timecards are computed once and read twice."""
    d = SupportData.from_dir(spark, data_dir)
    timecards = write_once(d.timecard_current.select("export_file", "line_no", "svc", "analyst", "date"), "current-timecards")
    return timecard_latest_case_from(timecards, d.case_current)


# -- reference SQL (DuckDB) for the tests ----------------------------------------------------

TIMECARD_LATEST_CASE_SQL = prepared_sql(
    """
SELECT t.export_file, t.line_no, t.svc, t.analyst, t.date, c.case_number, c.date AS case_date,
       CAST(t.date - c.date AS INT) AS days
FROM timecard_current t ASOF LEFT JOIN days c ON t.analyst = c.analyst AND t.date >= c.date""",
    """
days AS (SELECT analyst, date, max(case_number) AS case_number FROM case_current
         WHERE analyst IS NOT NULL AND date IS NOT NULL AND case_number IS NOT NULL GROUP BY analyst, date)""",
)
