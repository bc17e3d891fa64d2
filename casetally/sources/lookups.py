"""The three small lookups: team roster, staff hire dates and code owners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.functions.dates import parse_mdy
from casetally.functions.text import clean_text, full_name, not_in
from casetally.sources.exports import require_columns

# Groups on the roster and staff list that do not report as support teams.
NON_REPORTING = ("WFA", "L2", "Manager", "Robert Half", "TAM")


def excluded_groups(keep_tam: bool) -> tuple[str, ...]:
    return tuple(g for g in NON_REPORTING if not (keep_tam and g == "TAM"))


def listed_analysts(roster: DataFrame) -> DataFrame:
    """Every roster line as ``analyst`` (first and last name) and ``team``, non-reporting groups included."""
    require_columns(roster, ("first", "last", "team"), "roster")
    first, last, team = (clean_text(c) for c in ("first", "last", "team"))
    return roster.select(full_name(first, last).alias("analyst"), team.alias("team"))


def roster_teams(roster: DataFrame, keep_tam: bool = False) -> DataFrame:
    """Analyst-to-team lookup: ``analyst`` (first and last name) and ``team``.

    Non-reporting groups are dropped (TAM stays when `keep_tam`), rows with no
    team stay, and repeated rows and names are kept: an analyst listed on two
    teams counts on both, as in the source reports.
    """
    return listed_analysts(roster).where(not_in("team", excluded_groups(keep_tam)))


def staff_start_dates(staff: DataFrame) -> DataFrame:
    """Hire date of every reporting analyst: ``analyst`` and ``startdate``.

    Staff in non-reporting roles and rows without a hire date are dropped; an
    unreadable hire date stays as a null ``startdate``.
    """
    require_columns(staff, ("first", "last", "role", "hire_date"), "staff_dates")
    cleaned = staff.select(
        full_name(clean_text("first"), clean_text("last")).alias("analyst"),
        clean_text("role").alias("role"),
        clean_text("hire_date").alias("hire_date"),
    )
    return (
        cleaned.where(not_in("role", NON_REPORTING) & F.col("hire_date").isNotNull())
        .select("analyst", parse_mdy("hire_date").alias("startdate"))
    )


def resolution_owners(owners: DataFrame) -> DataFrame:
    """Owning group of each sub-resolution code, values trimmed, empty and NA null."""
    require_columns(owners, ("subresolution", "owner"), "resolution_owners")
    return owners.select(clean_text("subresolution").alias("subresolution"), clean_text("owner").alias("owner"))
