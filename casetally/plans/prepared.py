"""Prepared tables: typed and current facts joined to the lookups.

The reports read the facts in a few prepared forms that differ in their
roster join, code requirements and date window; each report names its input.
`SupportData` builds them lazily from the five source tables, once per
instance, so a job that writes several reports plans each input once.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.functions.dates import floor_month
from casetally.operators.current import latest_export_rows
from casetally.operators.joins import checked_broadcast, null_safe_left_join
from casetally.sources.csv_exports import (
    OWNERS_CSV_HEADER,
    ROSTER_CSV_HEADER,
    STAFF_CSV_HEADER,
    read_export_csv,
    read_lookup_csv,
)
from casetally.sources.exports import CASES, TIMECARDS, ExportKind, drop_footers, read_table, typed_export
from casetally.sources.sinks import write_table
from casetally.sources.lookups import resolution_owners, roster_teams, staff_start_dates

# Months of the dashboard unless a caller sets others: August 2020 to June 2021.
DASHBOARD_FIRST_MONTH = dt.date(2020, 8, 1)
DASHBOARD_UNTIL = dt.date(2021, 7, 1)
# Team report: timecards created after this day.
ENRICHED_AFTER = dt.date(2020, 7, 31)
# L2 workload report and case tables of the team report: records after this day.
WORKLOAD_AFTER = dt.date(2020, 7, 27)

SOURCE_TABLES = ("timecards", "support_cases", "roster", "staff_dates", "resolution_owners")


def in_window(c: str, after: dt.date | None, before: dt.date | None = None):
    cond = F.lit(True)
    if after is not None:
        cond = cond & (F.col(c) > F.lit(after))
    if before is not None:
        cond = cond & (F.col(c) < F.lit(before))
    return cond


class SupportData:
    """The five source tables and every table derived from them."""

    def __init__(
        self,
        spark: SparkSession,
        timecards: DataFrame,
        support_cases: DataFrame,
        roster: DataFrame,
        staff_dates: DataFrame | None = None,
        resolution_owners: DataFrame | None = None,
    ):
        self.spark = spark
        self.timecards = timecards
        self.support_cases = support_cases
        self.roster = roster
        self.staff_dates = staff_dates
        self.resolution_owners_raw = resolution_owners
        self._given: dict[str, DataFrame] = {}
        #: Months of the dashboard: from `first_month` up to, but not including, `until`.
        self.first_month, self.until = DASHBOARD_FIRST_MONTH, DASHBOARD_UNTIL

    @classmethod
    def from_current(
        cls, spark: SparkSession, case_current: DataFrame, timecard_current: DataFrame, roster: DataFrame, **lookups
    ) -> "SupportData":
        """Start from already merged current tables (as a streaming merge keeps them)."""
        d = cls(spark, None, None, roster, lookups.get("staff_dates"), lookups.get("resolution_owners"))
        d._given = {"case_current": case_current, "timecard_current": timecard_current}
        return d

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> "SupportData":
        """Read the source tables stored as ``<data_dir>/<table>.parquet``."""
        return cls(spark, *(read_table(spark, data_dir, t) for t in SOURCE_TABLES))

    @classmethod
    def from_csv(
        cls,
        spark: SparkSession,
        timecards: str,
        support_cases: str,
        roster: str,
        staff_dates: str | None = None,
        resolution_owners: str | None = None,
    ) -> "SupportData":
        """Read the CSV exports and lookups under the given paths (files, folders or globs)."""
        return cls(
            spark,
            read_export_csv(spark, timecards, TIMECARDS),
            read_export_csv(spark, support_cases, CASES),
            read_lookup_csv(spark, roster, ROSTER_CSV_HEADER, "roster"),
            staff_dates and read_lookup_csv(spark, staff_dates, STAFF_CSV_HEADER, "staff_dates"),
            resolution_owners and read_lookup_csv(spark, resolution_owners, OWNERS_CSV_HEADER, "resolution_owners"),
        )

    def reporting(self, first_month: dt.date | None = None, until: dt.date | None = None) -> "SupportData":
        """Set the months of the dashboard, before its tables are used; what isn't given stays."""
        self.first_month, self.until = first_month or self.first_month, until or self.until
        return self

    def materialise(self, folder: str, *names: str) -> None:
        """Write prepared tables below `folder` and use the written ones from now on.

        Reports that read a table many times then don't compute it again, and a
        lost executor costs a reread only.
        """
        for name in names:
            table = getattr(self, name)
            write_table(table, f"{folder}/{name}")
            setattr(self, name, self.spark.read.schema(table.schema).parquet(f"{folder}/{name}"))

    # -- typed and current facts -------------------------------------------------

    @cached_property
    def typed_timecards(self) -> DataFrame:
        """Every timecard record, typed, report footers included."""
        return typed_export(self.timecards, TIMECARDS)

    @cached_property
    def typed_cases(self) -> DataFrame:
        """Every case record, typed, report footers included."""
        return typed_export(self.support_cases, CASES)

    @cached_property
    def versioned_timecards(self) -> DataFrame:
        """The timecard records with the ``version`` of their export file, a number that grows with the pull time."""
        return drop_footers(self.typed_timecards)

    @cached_property
    def versioned_cases(self) -> DataFrame:
        """The case records with the ``version`` of their export file."""
        return drop_footers(self.typed_cases)

    @property
    def timecard_records(self) -> DataFrame:
        """Every non-footer timecard record, typed."""
        return self.versioned_timecards.select(*TIMECARDS.output_columns)

    @property
    def case_records(self) -> DataFrame:
        """Every non-footer case record, typed."""
        return self.versioned_cases.select(*CASES.output_columns)

    def _current(self, versioned: DataFrame, kind: ExportKind) -> DataFrame:
        return latest_export_rows(versioned, kind.key, version=("version",)).select(*kind.output_columns)

    @cached_property
    def timecard_current(self) -> DataFrame:
        """Each timecard as its most recent export shows it."""
        if "timecard_current" in self._given:
            return self._given["timecard_current"]
        return self._current(self.versioned_timecards, TIMECARDS)

    @cached_property
    def case_current(self) -> DataFrame:
        """Each case as its most recent export shows it."""
        if "case_current" in self._given:
            return self._given["case_current"]
        return self._current(self.versioned_cases, CASES)

    # -- lookups -------------------------------------------------------------------

    def roster_teams(self, keep_tam: bool = False) -> DataFrame:
        return self._roster_tam if keep_tam else self._roster

    @cached_property
    def _roster(self) -> DataFrame:
        return checked_broadcast(roster_teams(self.roster, keep_tam=False))

    @cached_property
    def _roster_tam(self) -> DataFrame:
        return checked_broadcast(roster_teams(self.roster, keep_tam=True))

    @cached_property
    def staff_start_dates(self) -> DataFrame:
        return checked_broadcast(staff_start_dates(self.staff_dates))

    @cached_property
    def owners(self) -> DataFrame:
        return checked_broadcast(resolution_owners(self.resolution_owners_raw))

    # -- prepared tables -------------------------------------------------------------

    def _with_team(self, facts: DataFrame, require_team: bool) -> DataFrame:
        joined = facts.join(self.roster_teams(False), "analyst", "inner")
        return joined.where(F.col("team").isNotNull()) if require_team else joined

    @cached_property
    def svc_monthly(self) -> DataFrame:
        """Dashboard timecards: rostered teams, month-floored, August 2020 to June 2021."""
        tc = self.timecard_current.withColumn("month", floor_month("date")).where(
            (F.col("month") >= F.lit(self.first_month)) & (F.col("month") < F.lit(self.until))
        )
        return self._with_team(tc, require_team=True).select(
            "svc", "analyst", "resolution", "subresolution", "l2", "team", "month"
        )

    @cached_property
    def cases_monthly(self) -> DataFrame:
        """Dashboard cases: rostered analysts (null team kept), month-floored, same window."""
        cases = self.case_current.withColumn("month", floor_month("date")).where(
            (F.col("month") >= F.lit(self.first_month)) & (F.col("month") < F.lit(self.until))
        )
        return self._with_team(cases, require_team=False).select("case_number", "analyst", "team", "month")

    @cached_property
    def team_timecards(self) -> DataFrame:
        """What `svc_enriched` and `svc_coded` share: timecards of rostered teams, created after 27 July 2020."""
        tc = self.timecard_current.where(in_window("date", min(ENRICHED_AFTER, WORKLOAD_AFTER)))
        return self._with_team(tc, require_team=True).select(
            "svc", "analyst", "cs_segment", "fi_segment", "resolution", "subresolution", "l2", "team", "date"
        )

    @cached_property
    def svc_enriched(self) -> DataFrame:
        """Team-report timecards: rostered team, owning group and hire date, created after 31 July 2020."""
        with_team = self.team_timecards.where(in_window("date", ENRICHED_AFTER))
        with_owner = null_safe_left_join(with_team, self.owners, "subresolution")
        with_start = with_owner.join(self.staff_start_dates, "analyst", "left")
        return with_start.select(
            "svc", "analyst", "cs_segment", "fi_segment", "resolution", "subresolution",
            "l2", "team", "owner", "startdate", "date",
        )

    @cached_property
    def svc_coded(self) -> DataFrame:
        """Workload timecards: both codes present, rostered team, created after 27 July 2020."""
        coded = F.col("resolution").isNotNull() & F.col("subresolution").isNotNull()
        return self.team_timecards.where(coded & in_window("date", WORKLOAD_AFTER)).select(
            "svc", "analyst", "resolution", "subresolution", "l2", "team", "date"
        )

    @cached_property
    def cases_daily(self) -> DataFrame:
        """Team-report cases: rostered analysts (null team kept), opened after 27 July 2020."""
        cases = self.case_current.where(in_window("date", WORKLOAD_AFTER))
        return self._with_team(cases, require_team=False).select("case_number", "analyst", "team", "date")

    @cached_property
    def snapshot(self) -> DataFrame:
        """De-duplicated current timecards with team (TAM kept) and owner; no team or date filter.

        Equal rows have the same id.  The first two keys are those by which the
        latest exports were matched, so rows that moved for that don't move again.
        """
        with_team = self.timecard_current.join(self.roster_teams(True), "analyst", "left")
        with_owner = null_safe_left_join(with_team, self.owners, "subresolution")
        columns = ["svc", "analyst", "cs_segment", "fi_segment", "resolution", "subresolution", "date", "l2", "team", "owner"]
        return with_owner.groupBy(F.coalesce("svc", F.lit("")), F.isnull("svc"), *columns).agg(F.lit(1)).select(*columns)


# -- reference SQL --------------------------------------------------------------------
#
# The same tables written as plain SQL (DuckDB dialect) over the five source
# tables, used by the tests to check the DataFrame plans.  `prepared_sql`
# prefixes a query with these common table expressions.

# Groups on the roster and staff list that do not report as support teams, as an SQL list.
_NON_REPORTING_SQL = "('WFA', 'L2', 'Manager', 'Robert Half', 'TAM')"
_NON_REPORTING_NO_TAM_SQL = "('WFA', 'L2', 'Manager', 'Robert Half')"


def _trim_sql(c: str) -> str:
    return rf"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def _clean_sql(c: str) -> str:
    return f"nullif(nullif({_trim_sql(c)}, ''), 'NA')"


def _name_sql(first: str, last: str) -> str:
    return f"concat_ws(' ', coalesce({_clean_sql(first)}, 'NA'), coalesce({_clean_sql(last)}, 'NA'))"


_NUMERIC_DATE_RE = r"^(\d{1,2})/(\d{1,2})/(\d{2}|\d{4})$"
_WORDED_DATE_RE = r"^([A-Za-z]+)\s+(\d{1,2}),\s*(\d{4})$"


def _mdy_sql(c: str) -> str:
    """Month-day-year text (already cleaned) to a date, null when not a date."""
    num = lambda g: f"regexp_extract({c}, '{_NUMERIC_DATE_RE}', {g})"
    word = lambda g: f"regexp_extract({c}, '{_WORDED_DATE_RE}', {g})"
    two_digit = f"CASE WHEN CAST({num(3)} AS INT) >= 69 THEN 1900 ELSE 2000 END + CAST({num(3)} AS INT)"
    num_year = f"CASE WHEN length({num(3)}) = 2 THEN {two_digit} ELSE CAST({num(3)} AS INT) END"
    names = "['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december']"
    abbrevs = "['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec']"
    word_month = f"coalesce(list_position({names}, lower({word(1)})), list_position({abbrevs}, lower({word(1)})))"
    iso = "printf('%04d-%02d-%02d', {}, {}, {})"
    return (
        f"CASE WHEN regexp_full_match({c}, '{_NUMERIC_DATE_RE[1:-1]}') "
        f"THEN TRY_CAST({iso.format(num_year, f'CAST({num(1)} AS INT)', f'CAST({num(2)} AS INT)')} AS DATE) "
        f"WHEN regexp_full_match({c}, '{_WORDED_DATE_RE[1:-1]}') "
        f"THEN TRY_CAST({iso.format(f'CAST({word(3)} AS INT)', word_month, f'CAST({word(2)} AS INT)')} AS DATE) END"
    )


def _records_sql(prefix: str, table: str, columns: tuple[tuple[str, str], ...], raw_date: str) -> str:
    cleaned = ", ".join(f"{_clean_sql(raw)} AS {typed}" for raw, typed in columns)
    return f"""
{prefix}_cut AS (
  SELECT export_file, min(line_no) AS footer_from FROM (
    SELECT export_file, line_no, dense_rank() OVER (PARTITION BY export_file ORDER BY line_no DESC) AS rk FROM {table}
  ) WHERE rk <= 5 GROUP BY export_file),
{prefix}_clean AS (
  SELECT {cleaned}, {_clean_sql(raw_date)} AS raw_date, {_trim_sql(raw_date)} AS raw_trim,
         t.export_file, t.line_no, t.pulled_at
  FROM {table} t JOIN {prefix}_cut c ON t.export_file = c.export_file WHERE t.line_no < c.footer_from),
{prefix}_parsed AS (SELECT *, {_mdy_sql('raw_date')} AS date FROM {prefix}_clean)"""


PREPARED_TABLES_SQL = (
    _records_sql(
        "tc", "timecards",
        (("timecard_id", "svc"), ("owner_name", "analyst"), ("cs_segment", "cs_segment"), ("fi_team", "fi_segment"),
         ("resolution", "resolution"), ("subresolution", "subresolution"), ("assigned_to", "l2")),
        "created_date",
    )
    + ","
    + _records_sql("cs", "support_cases", (("case_number", "case_number"), ("case_owner", "analyst")), "opened_date")
    + f""",
timecard_records AS (
  SELECT svc, analyst, cs_segment, fi_segment, resolution, subresolution, date, l2, export_file, line_no, pulled_at
  FROM tc_parsed),
case_records AS (SELECT case_number, analyst, date, export_file, line_no, pulled_at FROM cs_parsed),
timecard_current AS (
  SELECT svc, analyst, cs_segment, fi_segment, resolution, subresolution, date, l2, export_file, line_no, pulled_at
  FROM (SELECT *, rank() OVER (PARTITION BY svc ORDER BY pulled_at DESC, export_file DESC) AS rk FROM timecard_records)
  WHERE rk = 1),
case_current AS (
  SELECT case_number, analyst, date, export_file, line_no, pulled_at
  FROM (SELECT *, rank() OVER (PARTITION BY case_number ORDER BY pulled_at DESC, export_file DESC) AS rk
        FROM case_records)
  WHERE rk = 1),
roster_all AS (SELECT {_name_sql('first', 'last')} AS analyst, {_clean_sql('team')} AS team FROM roster),
roster_teams AS (SELECT analyst, team FROM roster_all WHERE team IS NULL OR team NOT IN {_NON_REPORTING_SQL}),
roster_teams_tam AS (SELECT analyst, team FROM roster_all WHERE team IS NULL OR team NOT IN {_NON_REPORTING_NO_TAM_SQL}),
staff_clean AS (
  SELECT {_name_sql('first', 'last')} AS analyst, {_clean_sql('role')} AS role, {_clean_sql('hire_date')} AS hire_raw
  FROM staff_dates),
staff_start_dates AS (
  SELECT analyst, {_mdy_sql('hire_raw')} AS startdate FROM staff_clean
  WHERE (role IS NULL OR role NOT IN {_NON_REPORTING_SQL}) AND hire_raw IS NOT NULL),
owners AS (SELECT {_clean_sql('subresolution')} AS subresolution, {_clean_sql('owner')} AS owner FROM resolution_owners),
svc_monthly AS (
  SELECT t.svc, t.analyst, t.resolution, t.subresolution, t.l2, r.team, CAST(date_trunc('month', t.date) AS DATE) AS month
  FROM timecard_current t JOIN roster_teams r ON t.analyst = r.analyst
  WHERE r.team IS NOT NULL AND date_trunc('month', t.date) > DATE '2020-07-31'
    AND date_trunc('month', t.date) < DATE '2021-07-01'),
cases_monthly AS (
  SELECT c.case_number, c.analyst, r.team, CAST(date_trunc('month', c.date) AS DATE) AS month
  FROM case_current c JOIN roster_teams r ON c.analyst = r.analyst
  WHERE date_trunc('month', c.date) > DATE '2020-07-31' AND date_trunc('month', c.date) < DATE '2021-07-01'),
svc_enriched AS (
  SELECT t.svc, t.analyst, t.cs_segment, t.fi_segment, t.resolution, t.subresolution, t.l2, r.team, o.owner,
         s.startdate, t.date
  FROM timecard_current t JOIN roster_teams r ON t.analyst = r.analyst
  LEFT JOIN owners o ON t.subresolution IS NOT DISTINCT FROM o.subresolution
  LEFT JOIN staff_start_dates s ON t.analyst = s.analyst
  WHERE r.team IS NOT NULL AND t.date > DATE '2020-07-31'),
svc_coded AS (
  SELECT t.svc, t.analyst, t.resolution, t.subresolution, t.l2, r.team, t.date
  FROM timecard_current t JOIN roster_teams r ON t.analyst = r.analyst
  WHERE t.resolution IS NOT NULL AND t.subresolution IS NOT NULL AND r.team IS NOT NULL
    AND t.date > DATE '2020-07-27'),
cases_daily AS (
  SELECT c.case_number, c.analyst, r.team, c.date
  FROM case_current c JOIN roster_teams r ON c.analyst = r.analyst WHERE c.date > DATE '2020-07-27'),
snapshot AS (
  SELECT DISTINCT t.svc, t.analyst, t.cs_segment, t.fi_segment, t.resolution, t.subresolution, t.date, t.l2,
         r.team, o.owner
  FROM timecard_current t LEFT JOIN roster_teams_tam r ON t.analyst = r.analyst
  LEFT JOIN owners o ON t.subresolution IS NOT DISTINCT FROM o.subresolution)"""
)


def prepared_sql(select: str, ctes: str = "") -> str:
    """`select` (with optional extra common table expressions) over the prepared tables."""
    extra = f",\n{ctes}" if ctes else ""
    return f"WITH {PREPARED_TABLES_SQL}{extra}\n{select}"


def share_sql(source: str, key: str, name: str, where: str = "TRUE") -> str:
    """Each `key` value's percentage of the rows of `source` that satisfy `where`."""
    return (
        f"SELECT {key}, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM {source} WHERE {where}) * 100 AS {name} "
        f"FROM {source} WHERE {where} GROUP BY {key}"
    )


TIMECARD_RECORDS_SQL = prepared_sql("SELECT * FROM timecard_records")
CASE_RECORDS_SQL = prepared_sql("SELECT * FROM case_records")
TIMECARD_CURRENT_SQL = prepared_sql("SELECT * FROM timecard_current")
CASE_CURRENT_SQL = prepared_sql("SELECT * FROM case_current")
ROSTER_TEAMS_SQL = prepared_sql("SELECT * FROM roster_teams")
STAFF_START_DATES_SQL = prepared_sql("SELECT * FROM staff_start_dates")
SVC_MONTHLY_SQL = prepared_sql("SELECT * FROM svc_monthly")
CASES_MONTHLY_SQL = prepared_sql("SELECT * FROM cases_monthly")
SVC_ENRICHED_SQL = prepared_sql("SELECT * FROM svc_enriched")
SVC_CODED_SQL = prepared_sql("SELECT * FROM svc_coded")
CASES_DAILY_SQL = prepared_sql("SELECT * FROM cases_daily")
SNAPSHOT_SQL = prepared_sql("SELECT * FROM snapshot")
