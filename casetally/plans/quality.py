"""Data-quality reports: records the reports cannot use, repeated ids, roster
gaps and conflicts, uncovered codes, export-file checks and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.functions.dates import floor_month, parse_mdy
from casetally.functions.text import clean_text, trim_space
from casetally.operators.aggregates import ordered
from casetally.operators.joins import checked_broadcast
from casetally.plans.prepared import SupportData, prepared_sql
from casetally.sources.exports import CASES, FOOTER_RECORDS, TIMECARDS, ExportKind, export_records, footer_cutoffs
from casetally.sources.locations import run_dir
from casetally.sources.sinks import write_table


def _trimmed(c: str):
    return trim_space(c)


def roster_names(roster_tam: DataFrame) -> DataFrame:
    """Distinct analyst names of the roster (TAM kept), for membership tests."""
    return checked_broadcast(roster_tam.select("analyst").distinct())


# -- quarantine ------------------------------------------------------------------------


def timecard_quarantine_from(d: SupportData) -> DataFrame:
    return _quarantine(d.timecards, TIMECARDS, d.roster_teams(True))


def case_quarantine_from(d: SupportData) -> DataFrame:
    return _quarantine(d.support_cases, CASES, d.roster_teams(True))


def _quarantine(raw: DataFrame, kind: ExportKind, roster_tam: DataFrame) -> DataFrame:
    """One row per (record, reason) for records the reports cannot use.

    Reasons: missing_date (no date text), bad_date (date text that does not
    parse), missing_analyst, unknown_analyst (a name on no roster line, exact
    and case-sensitive).  A record can have several reasons.  One pass over
    the records; the roster names are broadcast.
    """
    records = export_records(raw, kind).withColumn("_raw_trim", _trimmed(kind.raw_date))
    typed = _with_raw(records, kind)
    names = roster_names(roster_tam).select(F.col("analyst").alias("_name"), F.lit(True).alias("_known"))
    flagged = typed.join(names, typed["analyst"] == names["_name"], "left")
    def reason(name, value):
        return F.struct(F.lit(name).alias("reason"), value.cast("string").alias("raw_value"))

    reason_rows = F.array(
        F.when(F.col("raw_date").isNull(), reason("missing_date", F.col("_raw_trim"))),
        F.when(F.col("raw_date").isNotNull() & F.col("date").isNull(), reason("bad_date", F.col("_raw_trim"))),
        F.when(F.col("analyst").isNull(), reason("missing_analyst", F.lit(None))),
        F.when(F.col("analyst").isNotNull() & F.col("_known").isNull(), reason("unknown_analyst", F.col("analyst"))),
    )
    exploded = flagged.select(
        "export_file", "line_no", kind.key, F.explode(F.filter(reason_rows, lambda r: r.isNotNull())).alias("q")
    )
    return exploded.select(
        "export_file", "line_no", kind.key, F.col("q.reason").alias("reason"), F.col("q.raw_value").alias("raw_value")
    )


def _with_raw(records: DataFrame, kind: ExportKind) -> DataFrame:
    """Typed key and analyst of the records, the merely trimmed and the cleaned
    raw date, and the date parsed from the cleaned text."""
    cols = {typed: clean_text(raw) for raw, typed in kind.text_columns}
    cleaned = records.select(
        "export_file",
        "line_no",
        cols[kind.key].alias(kind.key),
        cols["analyst"].alias("analyst"),
        F.col("_raw_trim"),
        clean_text(kind.raw_date).alias("raw_date"),
    )
    return cleaned.withColumn("date", parse_mdy("raw_date", cleaned=True))


def run_quarantine(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Write both quarantine tables next to, not inside, the clean tables."""
    d = SupportData.from_dir(spark, data_dir)
    write_table(timecard_quarantine_from(d), f"{output_dir.rstrip('/')}/timecard_quarantine")
    write_table(case_quarantine_from(d), f"{output_dir.rstrip('/')}/case_quarantine")


# -- repeated ids, roster gaps and uncovered codes ------------------------------------------


def duplicate_timecards_from(timecard_records: DataFrame) -> DataFrame:
    """Timecard ids with two or more export records and whether their content changed.

    Content is compared through the least and greatest (analyst, resolution,
    subresolution, l2, date) tuple of each id: they are equal exactly when all
    records agree (null equal to null), and both are partial aggregates.
    """
    content = F.struct("analyst", "resolution", "subresolution", "l2", "date")
    agg = timecard_records.groupBy("svc").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("export_file").alias("exports"),
        F.min(content).alias("_lo"),
        F.max(content).alias("_hi"),
        F.min("pulled_at").alias("first_pulled"),
        F.max("pulled_at").alias("last_pulled"),
    )
    return agg.where(F.col("records") >= 2).select(
        "svc", "records", "exports", (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("changed"),
        "first_pulled", "last_pulled",
    ).orderBy("svc")


def unrostered_activity_from(case_current: DataFrame, timecard_current: DataFrame, roster_tam: DataFrame) -> DataFrame:
    """Cases and timecards per owner name that matches no roster line (null is one group).

    Both tables are aggregated per name first (partial aggregation keeps the
    busiest analyst cheap); only the per-name counts are compared with the
    broadcast roster names and combined.
    """
    names = roster_names(roster_tam)
    cases = case_current.groupBy("analyst").agg(F.count(F.lit(1)).alias("cases"), F.lit(0).cast("bigint").alias("svcs"))
    svcs = timecard_current.groupBy("analyst").agg(F.lit(0).cast("bigint").alias("cases"), F.count(F.lit(1)).alias("svcs"))
    both = cases.unionByName(svcs).join(names, "analyst", "left_anti")
    out = both.groupBy("analyst").agg(F.sum("cases").cast("bigint").alias("cases"), F.sum("svcs").cast("bigint").alias("svcs"))
    return out.orderBy((F.col("cases") + F.col("svcs")).desc(), F.col("analyst").asc_nulls_last())


def unowned_subresolutions_from(timecard_current: DataFrame, owners: DataFrame) -> DataFrame:
    """Codes of current timecards that no owner row with a non-null owner covers."""
    covered = owners.where(F.col("owner").isNotNull()).select(F.col("subresolution").alias("_s")).distinct()
    counts = timecard_current.groupBy("subresolution").agg(F.count(F.lit(1)).alias("total"))
    return ordered(
        counts.join(covered, counts["subresolution"].eqNullSafe(covered["_s"]), "left_anti"),
        "total",
        "subresolution",
    )


def roster_conflicts_from(roster_tam: DataFrame) -> DataFrame:
    """Names listed on two or more roster lines, with their distinct teams."""
    agg = roster_tam.groupBy("analyst").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("team").alias("teams"),
        F.max(F.col("team").isNull()).alias("has_null_team"),
    )
    return agg.where(F.col("entries") >= 2).orderBy(F.col("entries").desc(), "analyst")


# -- export files and arrival lag ----------------------------------------------------------


def export_file_audit_from(raw: DataFrame, kind: ExportKind, source: str) -> DataFrame:
    """Per export file: record counts, line-number gaps, footer shape and date range.

    A file is gapless when its line numbers are exactly 1..records: lowest 1,
    highest and distinct count equal to the record count.  The footer is well-formed when
    its five records carry text only in the first column.
    """
    cols = [raw_c for raw_c, _ in kind.text_columns] + [kind.raw_date]
    first, others = cols[0], cols[1:]
    cut = checked_broadcast(footer_cutoffs(raw))
    rows = raw.join(cut, "export_file", "left")
    in_footer = F.col("line_no") >= F.col("footer_from")
    blank = F.lit(True)
    for c in others:
        blank = blank & F.col(c).isNull()
    date = F.when(~in_footer, parse_mdy(kind.raw_date))
    agg = rows.groupBy("export_file").agg(
        F.count(F.lit(1)).alias("records"),
        F.max("line_no").alias("max_line_no"),
        F.min("line_no").alias("_min_line"),
        F.count_distinct("line_no").alias("_distinct_lines"),
        F.count(F.when(in_footer, 1)).alias("_footer_n"),
        F.coalesce(F.min(F.when(in_footer, blank)), F.lit(False)).alias("_footer_blank"),
        F.max("pulled_at").alias("pulled_at"),
        F.min(date).alias("min_date"),
        F.max(date).alias("max_date"),
    )
    return agg.select(
        F.lit(source).alias("source"),
        "export_file",
        "records",
        F.greatest(F.col("records") - FOOTER_RECORDS, F.lit(0)).cast("bigint").alias("data_records"),
        "max_line_no",
        (
            (F.col("_min_line") == 1) & (F.col("max_line_no") == F.col("records"))
            & (F.col("_distinct_lines") == F.col("records"))
        ).alias("gapless"),
        ((F.col("_footer_n") == FOOTER_RECORDS) & F.col("_footer_blank")).alias("footer_ok"),
        "pulled_at",
        "min_date",
        "max_date",
    )


def export_file_audit_all(d: SupportData) -> DataFrame:
    tc = export_file_audit_from(d.timecards, TIMECARDS, "timecards")
    cs = export_file_audit_from(d.support_cases, CASES, "support_cases")
    return tc.unionByName(cs).orderBy("source", "export_file")


def late_arrivals_by_month_from(timecard_records: DataFrame, late_days: int = 14) -> DataFrame:
    """Per created month: timecards, those that first reached an export more than
    `late_days` days after creation, and the longest such lag."""
    per_svc = timecard_records.where(F.col("date").isNotNull()).groupBy("svc").agg(
        F.min("pulled_at").alias("first_pull"), F.min("date").alias("created")
    )
    # Calendar day of the first pull in UTC, independent of the session time zone.
    pull_day = F.date_from_unix_date(F.floor(F.unix_micros("first_pull") / F.lit(86_400_000_000)).cast("int"))
    lag = F.datediff(pull_day, F.col("created"))
    with_lag = per_svc.select(floor_month("created").alias("month"), lag.alias("lag_days"))
    return with_lag.groupBy("month").agg(
        F.count(F.lit(1)).alias("svcs"),
        F.count(F.when(F.col("lag_days") > late_days, 1)).alias("late_svcs"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
    ).orderBy("month")


# -- path-level entry points -----------------------------------------------------------------


def timecard_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the timecard quarantine into a fresh folder and return it."""
    out = f"{run_dir(spark, 'timecard_quarantine')}/timecard_quarantine"
    write_table(timecard_quarantine_from(SupportData.from_dir(spark, data_dir)), out)
    return spark.read.parquet(out)


def case_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the case quarantine into a fresh folder and return it."""
    out = f"{run_dir(spark, 'case_quarantine')}/case_quarantine"
    write_table(case_quarantine_from(SupportData.from_dir(spark, data_dir)), out)
    return spark.read.parquet(out)


def duplicate_timecards(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_timecards_from(SupportData.from_dir(spark, data_dir).timecard_records)


def unrostered_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    d = SupportData.from_dir(spark, data_dir)
    return unrostered_activity_from(d.case_current, d.timecard_current, d.roster_teams(True))


def unowned_subresolutions(spark: SparkSession, data_dir: str) -> DataFrame:
    d = SupportData.from_dir(spark, data_dir)
    return unowned_subresolutions_from(d.timecard_current, d.owners)


def roster_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return roster_conflicts_from(SupportData.from_dir(spark, data_dir).roster_teams(True))


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_file_audit_all(SupportData.from_dir(spark, data_dir))


def late_arrivals_by_month(spark: SparkSession, data_dir: str, late_days: int = 14) -> DataFrame:
    return late_arrivals_by_month_from(SupportData.from_dir(spark, data_dir).timecard_records, late_days)


# -- reference SQL (DuckDB) for the tests ----------------------------------------------------


def _quarantine_sql(prefix: str, key: str) -> str:
    rows = f"{prefix}_parsed"
    roster = "NOT EXISTS (SELECT 1 FROM roster_teams_tam r WHERE r.analyst = q.analyst)"
    return prepared_sql(
        f"""
SELECT export_file, line_no, {key}, 'missing_date' AS reason, raw_trim AS raw_value FROM {rows} q WHERE raw_date IS NULL
UNION ALL
SELECT export_file, line_no, {key}, 'bad_date', raw_trim FROM {rows} q WHERE raw_date IS NOT NULL AND date IS NULL
UNION ALL
SELECT export_file, line_no, {key}, 'missing_analyst', NULL FROM {rows} q WHERE analyst IS NULL
UNION ALL
SELECT export_file, line_no, {key}, 'unknown_analyst', analyst FROM {rows} q WHERE analyst IS NOT NULL AND {roster}"""
    )


TIMECARD_QUARANTINE_SQL = _quarantine_sql("tc", "svc")
CASE_QUARANTINE_SQL = _quarantine_sql("cs", "case_number")

DUPLICATE_TIMECARDS_SQL = prepared_sql(
    """
SELECT svc, count(*) AS records, count(DISTINCT export_file) AS exports,
       count(DISTINCT {'a': analyst, 'r': resolution, 's': subresolution, 'l': l2, 'd': date}) > 1 AS changed,
       min(pulled_at) AS first_pulled, max(pulled_at) AS last_pulled
FROM timecard_records GROUP BY svc HAVING count(*) >= 2"""
)

UNROSTERED_ACTIVITY_SQL = prepared_sql(
    """
SELECT n.analyst, coalesce(c.cases, 0) AS cases, coalesce(s.svcs, 0) AS svcs
FROM names n
LEFT JOIN (SELECT analyst, count(*) AS cases FROM case_current GROUP BY analyst) c
  ON n.analyst IS NOT DISTINCT FROM c.analyst
LEFT JOIN (SELECT analyst, count(*) AS svcs FROM timecard_current GROUP BY analyst) s
  ON n.analyst IS NOT DISTINCT FROM s.analyst""",
    """
names AS (SELECT DISTINCT analyst FROM (SELECT analyst FROM case_current UNION ALL SELECT analyst FROM timecard_current) a
          WHERE analyst IS NULL OR NOT EXISTS (SELECT 1 FROM roster_teams_tam r WHERE r.analyst = a.analyst))""",
)

UNOWNED_SUBRESOLUTIONS_SQL = prepared_sql(
    """
SELECT subresolution, count(*) AS total FROM timecard_current t
WHERE NOT EXISTS (SELECT 1 FROM owners o
                  WHERE o.subresolution IS NOT DISTINCT FROM t.subresolution AND o.owner IS NOT NULL)
GROUP BY subresolution"""
)

ROSTER_CONFLICTS_SQL = prepared_sql(
    """
SELECT analyst, count(*) AS entries, count(DISTINCT team) AS teams, bool_or(team IS NULL) AS has_null_team
FROM roster_teams_tam GROUP BY analyst HAVING count(*) >= 2"""
)


def _audit_sql(table: str, source: str, columns: tuple[str, ...], raw_date: str) -> str:
    blank = " AND ".join(f"{c} IS NULL" for c in columns[1:] + (raw_date,))
    return f"""
SELECT '{source}' AS source, a.export_file, a.records, greatest(a.records - 5, 0) AS data_records, a.max_line_no,
       (a.min_line = 1 AND a.max_line_no = a.records AND a.distinct_lines = a.records) AS gapless,
       coalesce(f.footer_ok, FALSE) AS footer_ok, a.pulled_at, d.min_date, d.max_date
FROM (SELECT export_file, count(*) AS records, max(line_no) AS max_line_no, min(line_no) AS min_line,
             count(DISTINCT line_no) AS distinct_lines, max(pulled_at) AS pulled_at
      FROM {table} GROUP BY export_file) a
LEFT JOIN (SELECT t.export_file, count(*) = 5 AND bool_and({blank}) AS footer_ok
           FROM {table} t JOIN {'tc' if table == 'timecards' else 'cs'}_cut c ON t.export_file = c.export_file
           WHERE t.line_no >= c.footer_from GROUP BY t.export_file) f ON a.export_file = f.export_file
LEFT JOIN (SELECT export_file, min(date) AS min_date, max(date) AS max_date
           FROM {'tc' if table == 'timecards' else 'cs'}_parsed GROUP BY export_file) d ON a.export_file = d.export_file"""


EXPORT_FILE_AUDIT_SQL = prepared_sql(
    _audit_sql(
        "timecards", "timecards",
        ("timecard_id", "owner_name", "cs_segment", "fi_team", "resolution", "subresolution", "assigned_to"),
        "created_date",
    )
    + "\nUNION ALL\n"
    + _audit_sql("support_cases", "support_cases", ("case_number", "case_owner"), "opened_date")
)

LATE_ARRIVALS_BY_MONTH_SQL = prepared_sql(
    """
SELECT month, count(*) AS svcs, count(*) FILTER (WHERE lag_days > 14) AS late_svcs,
       CAST(max(lag_days) AS INT) AS max_lag_days
FROM (SELECT CAST(date_trunc('month', created) AS DATE) AS month,
             date_diff('day', created, CAST(timezone('UTC', first_pull) AS DATE)) AS lag_days
      FROM (SELECT svc, min(pulled_at) AS first_pull, min(date) AS created
            FROM timecard_records WHERE date IS NOT NULL GROUP BY svc))
GROUP BY month"""
)
