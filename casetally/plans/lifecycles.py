"""What happens to a record from export to export: how long timecards stay
uncoded, and which cases change hands between teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casetally.operators.joins import checked_broadcast
from casetally.plans.prepared import SupportData, prepared_sql
from casetally.sources.lookups import listed_analysts

_DAY = 24 * 60 * 60 * 1_000_000
# Records whose lives one task puts together, which bounds its memory.
RECORDS_PER_TASK = 250_000


def time_to_coding_from(versioned_timecards: DataFrame) -> DataFrame:
    """How long timecards wait for a resolution and sub-resolution after their first export.

    A survival estimate: of the timecards uncoded at first, ``at_risk`` waited
    at least ``days``, ``coded`` were coded then, and ``uncoded_share`` is the
    estimated share that waits longer.  Timecards never seen coded count as
    waiting until the last export.  Repeated records of an export count as its
    last one.

    All records of a timecard are brought together once, in as many parts as
    their number asks for.  There they shrink to one row per timecard and
    export, and then to one per pair of days, before anything is ordered.
    """
    coded = (F.col("resolution").isNotNull() & F.col("subresolution").isNotNull()).cast("long")
    day = F.floor(F.unix_micros("pulled_at") / _DAY)
    # The last line of an export decides; its lowest bit says whether it is coded.
    records = versioned_timecards.where(F.col("svc").isNotNull()).select("svc", "version", (2 * F.col("line_no") + coded).alias("line"), day.alias("day"))
    parts = max(versioned_timecards.count() // RECORDS_PER_TASK + 1, versioned_timecards.sparkSession.sparkContext.defaultParallelism)
    shown = records.repartition(parts, "svc").groupBy("svc", "version").agg(F.max("line").alias("last_line"), F.max("day").alias("day"))
    is_coded = F.col("last_line") % 2 == 1
    lives = shown.groupBy("svc").agg(
        F.min("version").alias("first"), F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.min(F.when(is_coded, F.col("version"))).alias("first_coded"), F.min(F.when(is_coded, F.col("day"))).alias("coded_day"),
    )
    waited = F.coalesce(F.col("first_coded") > F.col("first"), F.lit(True))
    spans = lives.groupBy(waited.alias("waited"), "first_day", "coded_day").agg(F.count(F.lit(1)).alias("n"), F.max("last_day").alias("last_day"))
    until = F.coalesce("coded_day", F.max("last_day").over(Window.partitionBy()))
    spans = spans.withColumn("days", (until - F.col("first_day")).cast("int")).where("waited")
    by_days = spans.groupBy("days").agg(F.sum("n").alias("left"), F.coalesce(F.sum(F.when(F.col("coded_day").isNotNull(), F.col("n"))), F.lit(0)).alias("coded"))
    longer = Window.partitionBy().orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    so_far = Window.partitionBy().orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    curve = by_days.withColumn("at_risk", F.sum("left").over(longer))
    curve = curve.withColumn("uncoded_share", F.product(1 - F.col("coded") / F.col("at_risk")).over(so_far))
    return curve.where("coded > 0").select("days", "at_risk", "coded", "uncoded_share").orderBy("days")


def case_handoffs_from(versioned_cases: DataFrame, roster: DataFrame) -> DataFrame:
    """Distinct cases handed from one team to another between successive exports.

    A case changes hands when an export names another analyst than the one
    before.  Each analyst stands for every team that the roster lists them on,
    non-reporting groups included; a missing or unlisted analyst has no team.
    Hand-offs within a team count too.
    """
    owners = versioned_cases.where(F.col("case_number").isNotNull()).groupBy("case_number", "version").agg(
        F.max_by(F.struct("analyst"), "line_no").alias("owner")
    )
    in_turn = Window.partitionBy("case_number").orderBy("version")
    moves = owners.withColumn("before", F.lag("owner").over(in_turn)).where(
        F.col("before").isNotNull() & ~F.col("before.analyst").eqNullSafe(F.col("owner.analyst"))
    )
    moves = moves.select("case_number", F.col("before.analyst").alias("from_analyst"), F.col("owner.analyst").alias("to_analyst")).distinct()
    teams = checked_broadcast(listed_analysts(roster).distinct())
    for side in ("from", "to"):
        moves = moves.join(teams.withColumnsRenamed({"analyst": f"{side}_analyst", "team": f"{side}_team"}), f"{side}_analyst", "left")
    return moves.groupBy("from_team", "to_team").agg(F.count_distinct("case_number").alias("cases")).orderBy(
        F.desc("cases"), F.col("from_team").asc_nulls_last(), F.col("to_team").asc_nulls_last()
    )


def time_to_coding(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_to_coding_from(SupportData.from_dir(spark, data_dir).versioned_timecards)


def case_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    d = SupportData.from_dir(spark, data_dir)
    return case_handoffs_from(d.versioned_cases, d.roster)


# -- reference SQL (DuckDB) for the tests ----------------------------------------------------

TIME_TO_CODING_SQL = prepared_sql(
    """
SELECT days, at_risk, coded, product(1 - coded / at_risk) OVER (ORDER BY days) AS uncoded_share
FROM (SELECT w.days, count(*) FILTER (WHERE w.coded) AS coded,
             (SELECT count(*) FROM waits x WHERE x.days >= w.days) AS at_risk
      FROM waits w GROUP BY w.days)
WHERE coded > 0""",
    """
shown AS (
  SELECT svc, pulled_at, export_file, resolution IS NOT NULL AND subresolution IS NOT NULL AS coded
  FROM (SELECT *, row_number() OVER (PARTITION BY svc, export_file ORDER BY line_no DESC) AS rn
        FROM timecard_records WHERE svc IS NOT NULL) WHERE rn = 1),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY svc ORDER BY pulled_at, export_file) AS rn FROM shown)
           WHERE rn = 1 AND NOT coded),
ends AS (SELECT f.svc, f.pulled_at AS start, min(s.pulled_at) AS done
         FROM firsts f LEFT JOIN shown s ON s.svc = f.svc AND s.coded GROUP BY f.svc, f.pulled_at),
waits AS (SELECT done IS NOT NULL AS coded,
                 CAST(date_diff('day', CAST(start AS DATE), CAST(coalesce(done, (SELECT max(pulled_at) FROM shown)) AS DATE)) AS INT) AS days
          FROM ends)""",
)
CASE_HANDOFFS_SQL = prepared_sql(
    """
SELECT f.team AS from_team, t.team AS to_team, count(DISTINCT m.case_number) AS cases
FROM moves m LEFT JOIN (SELECT DISTINCT * FROM roster_all) f ON f.analyst = m.before
             LEFT JOIN (SELECT DISTINCT * FROM roster_all) t ON t.analyst = m.analyst
GROUP BY f.team, t.team""",
    """
holders AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY case_number, export_file ORDER BY line_no DESC) AS rn
                          FROM case_records WHERE case_number IS NOT NULL) WHERE rn = 1),
moves AS (SELECT * FROM (
            SELECT case_number, analyst, lag(analyst) OVER w AS before, row_number() OVER w AS turn
            FROM holders WINDOW w AS (PARTITION BY case_number ORDER BY pulled_at, export_file))
          WHERE turn > 1 AND analyst IS DISTINCT FROM before)""",
)
