"""What past exports showed: every version of a timecard, and the dashboard
ratios as each monthly refresh would have published them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casetally.functions.dates import floor_month
from casetally.functions.numeric import rate_per_100
from casetally.plans.dashboard import ALL, select_segment
from casetally.plans.prepared import DASHBOARD_FIRST_MONTH, SupportData, prepared_sql
from casetally.sources.exports import TIMECARDS, ingest, read_table
from casetally.sources.locations import run_dir
from casetally.sources.versioned import commit, read_current

# What makes a version of a timecard.
CONTENT = ("analyst", "cs_segment", "fi_segment", "resolution", "subresolution", "date", "l2")

# The first day of each month from September 2020 to September 2021.
MONTHLY_REFRESHES = tuple(dt.date(2020 + m // 12, m % 12 + 1, 1) for m in range(8, 21))


# -- versions of a timecard ----------------------------------------------------------


def timecard_sightings(records: DataFrame) -> DataFrame:
    """Each timecard as each export shows it: its record with the highest line number there.

    Applied to its own result, or to several of them together, it gives the
    same rows again, however often an export is among them.
    """
    last = F.max_by(F.struct(*CONTENT), "line_no").alias("content")
    exports = records.where("svc IS NOT NULL").groupBy("svc", "pulled_at", "export_file")
    return exports.agg(F.max("line_no").alias("line_no"), last).select("svc", "pulled_at", "export_file", "line_no", "content.*")


def timecard_versions(sightings: DataFrame) -> DataFrame:
    """Versions of each timecard, a new one wherever an export changes its content.

    The rows of a timecard are at most as many as the exports that show it.
    """
    exports, versions = (Window.partitionBy("svc").orderBy(*c) for c in (("pulled_at", "export_file"), ("_n",)))
    content = F.struct(*CONTENT)
    seen = sightings.select(
        "svc", *CONTENT, "pulled_at",
        F.row_number().over(exports).alias("_n"),
        F.count(F.lit(1)).over(Window.partitionBy("svc")).alias("_exports"),
        content.eqNullSafe(F.lag(content).over(exports)).alias("_same"),
    )
    return seen.where("NOT _same").select(
        "svc",
        F.row_number().over(versions).cast("bigint").alias("version"),
        *CONTENT,
        F.col("pulled_at").alias("valid_from"),
        F.lead("pulled_at").over(versions).alias("valid_to"),
        (F.coalesce(F.lead("_n").over(versions), F.col("_exports") + 1) - F.col("_n")).alias("exports"),
    )


def stored_versions(sightings: DataFrame) -> DataFrame:
    """Versions of each timecard from stored sightings, in which an export can be repeated.

    Both steps work within a timecard, so its sightings are brought together once for both.
    """
    return timecard_versions(timecard_sightings(sightings.repartition("svc")))


def add_to_history(spark: SparkSession, table_dir: str, raw_exports: DataFrame) -> DataFrame:
    """Add timecard exports (footers still attached) to the stored history and return it.

    ``<table_dir>/sightings`` only grows.  The history is derived from it by
    pull time, so exports can come late, and again, in any order.
    """
    sightings = f"{table_dir.rstrip('/')}/sightings"
    timecard_sightings(ingest(raw_exports, TIMECARDS)).write.mode("append").parquet(sightings)
    history = f"{table_dir.rstrip('/')}/history"
    commit(spark, history, stored_versions(spark.read.parquet(sightings)))
    return read_current(spark, history)


# -- refreshes of the dashboard -----------------------------------------------------------


def _held_counts(records: DataFrame, key: str) -> DataFrame:
    """Records per analyst and month, with the time they were current.

    A record is current from its export's pull (``pulled_at``) until the next
    export with the same id (``replaced_at``, null for the latest).
    """
    same = [key, "pulled_at", "export_file"]
    rows = records.select(*same, "analyst", floor_month("date").alias("month"))
    counts = rows.groupBy(*same, "analyst", "month").agg(F.count(F.lit(1)).alias("_n"))
    by_id = Window.partitionBy(key)
    ranked = counts.withColumn("_export", F.dense_rank().over(by_id.orderBy("pulled_at", "export_file")))
    held = ranked.withColumn("replaced_at", F.first("pulled_at").over(by_id.orderBy("_export").rangeBetween(1, 1)))
    return held.groupBy("analyst", "month", "pulled_at", "replaced_at").agg(F.sum("_n").alias("_n"))


def dashboard_refresh_history_from(
    case_records: DataFrame,
    timecard_records: DataFrame,
    roster: DataFrame,
    refreshes: Iterable[dt.date] = MONTHLY_REFRESHES,
    segment: str = ALL,
) -> DataFrame:
    """The monthly ratios as refreshed on each of the given days, from the exports pulled before it (00:00 UTC).

    Takes typed records of all exports.  They are counted once for all
    refreshes; only the counts are set against the days.
    """
    days = F.array(*[
        F.struct(F.lit(day).alias("refresh"), F.lit(f"{day}T00:00:00Z").cast("timestamp").alias("at"))
        for day in sorted(set(refreshes))
    ])

    def published(records: DataFrame, key: str, name: str) -> DataFrame:
        counts = select_segment(_held_counts(records, key).join(roster, "analyst"), segment)
        if key == "svc":
            counts = counts.where("team IS NOT NULL")
        shown = F.filter(days, lambda r: (
            (F.col("pulled_at") < r["at"])
            & (F.col("replaced_at").isNull() | (F.col("replaced_at") >= r["at"]))
            & (F.col("month") < r["refresh"])
        ))
        rows = counts.where(F.col("month") >= F.lit(DASHBOARD_FIRST_MONTH)).select(F.inline(shown), "month", "_n")
        return rows.groupBy("refresh", "month").agg(F.sum("_n").alias(name))

    cases = published(case_records, "case_number", "total_cases")
    return cases.join(published(timecard_records, "svc", "total_svcs"), ["refresh", "month"], "left").select(
        "refresh", "month", "total_cases", "total_svcs",
        rate_per_100(F.col("total_svcs"), F.col("total_cases")).alias("ratio"),
    ).orderBy("refresh", "month")


# -- path-level entry points ---------------------------------------------------------


def timecard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history of all timecard exports into a fresh folder and return it."""
    return add_to_history(spark, run_dir(spark, "timecard_history"), read_table(spark, data_dir, TIMECARDS.table))


def dashboard_refresh_history(
    spark: SparkSession, data_dir: str, refreshes: Iterable[dt.date] = MONTHLY_REFRESHES, segment: str = ALL
) -> DataFrame:
    d = SupportData.from_dir(spark, data_dir)
    return dashboard_refresh_history_from(d.case_records, d.timecard_records, d.roster_teams(), refreshes, segment)


# -- reference SQL (DuckDB) for the tests ----------------------------------------------------

TIMECARD_HISTORY_SQL = prepared_sql(
    """
SELECT svc, version, any_value(content).analyst AS analyst, any_value(content).cs_segment AS cs_segment,
       any_value(content).fi_segment AS fi_segment, any_value(content).resolution AS resolution,
       any_value(content).subresolution AS subresolution, any_value(content).date AS date, any_value(content).l2 AS l2,
       min(pulled_at) AS valid_from, lead(min(pulled_at)) OVER (PARTITION BY svc ORDER BY version) AS valid_to,
       count(*) AS exports
FROM numbered GROUP BY svc, version""",
    """
sightings AS (
  SELECT svc, pulled_at, export_file, {'analyst': analyst, 'cs_segment': cs_segment, 'fi_segment': fi_segment,
         'resolution': resolution, 'subresolution': subresolution, 'date': date, 'l2': l2} AS content
  FROM timecard_records WHERE svc IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY svc, pulled_at, export_file ORDER BY line_no DESC) = 1),
compared AS (
  SELECT *, content IS DISTINCT FROM lag(content) OVER (PARTITION BY svc ORDER BY pulled_at, export_file) AS starts
  FROM sightings),
numbered AS (
  SELECT *, CAST(count(*) FILTER (WHERE starts) OVER (PARTITION BY svc ORDER BY pulled_at, export_file) AS BIGINT) AS version
  FROM compared)""",
)

DASHBOARD_REFRESH_HISTORY_SQL = prepared_sql(
    """
SELECT c.refresh, c.month, c.total_cases, s.total_svcs,
       round_even(CAST(s.total_svcs AS DOUBLE) / c.total_cases * 100, 3) AS ratio
FROM c LEFT JOIN s ON c.refresh = s.refresh AND c.month = s.month""",
    """
refreshes AS (
  SELECT CAST(unnest(generate_series(DATE '2020-09-01', DATE '2021-09-01', INTERVAL 1 MONTH)) AS DATE) AS refresh),
cases_then AS (
  SELECT refresh, analyst, CAST(date_trunc('month', date) AS DATE) AS month
  FROM refreshes JOIN case_records ON pulled_at < CAST(refresh AS TIMESTAMP)
  QUALIFY rank() OVER (PARTITION BY refresh, case_number ORDER BY pulled_at DESC, export_file DESC) = 1),
svcs_then AS (
  SELECT refresh, analyst, CAST(date_trunc('month', date) AS DATE) AS month
  FROM refreshes JOIN timecard_records ON pulled_at < CAST(refresh AS TIMESTAMP)
  QUALIFY rank() OVER (PARTITION BY refresh, svc ORDER BY pulled_at DESC, export_file DESC) = 1),
c AS (SELECT refresh, month, count(*) AS total_cases FROM cases_then JOIN roster_teams USING (analyst)
      WHERE month >= DATE '2020-08-01' AND month < refresh GROUP BY ALL),
s AS (SELECT refresh, month, count(*) AS total_svcs FROM svcs_then JOIN roster_teams USING (analyst)
      WHERE team IS NOT NULL AND month >= DATE '2020-08-01' AND month < refresh GROUP BY ALL)""",
)
