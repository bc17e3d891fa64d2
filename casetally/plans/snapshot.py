"""The timecard snapshot export and its share summaries.

The snapshot is the current timecard table with every analyst's team (TAM
kept) and every code's owning group, rows equal in all columns kept once, with
no team or date filter.  Analysts missing from the roster form a null-team
group in the shares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.functions.numeric import percent
from casetally.operators.aggregates import count_by, ordered, share_by, top_n_with_ties, with_total
from casetally.plans.prepared import SupportData, prepared_sql, share_sql
from casetally.plans.team_report import IMPLEMENTATION, PLATFORM_ADMIN, SETUP_FIX
from casetally.sources.locations import run_dir
from casetally.sources.sinks import write_csv, write_numbered_csv, write_once, write_table

TOP_SHARE_CODES = 15


def code_share_by_team_from(snapshot: DataFrame, code: str) -> DataFrame:
    """Each team's share of the snapshot rows with sub-resolution `code` (exact match)."""
    base = snapshot.where(F.col("subresolution") == F.lit(code))
    return ordered(share_by(base, "team", "per"), "per", "team")


def top_subresolution_share_from(snapshot: DataFrame, n: int = TOP_SHARE_CODES) -> DataFrame:
    """The fifteen largest sub-resolutions by share of all snapshot rows, ties kept.

    A code with two owning groups gives two rows with the same share; the null
    code competes like any other.
    """
    counts = with_total(count_by(snapshot, "subresolution", "_n"), "_n")
    shares = counts.select("subresolution", percent(F.col("_n"), F.col("_total")).alias("per"))
    owners = snapshot.select("subresolution", "owner").distinct()
    r = owners.withColumnRenamed("subresolution", "_s")
    candidates = shares.join(r, shares["subresolution"].eqNullSafe(r["_s"]), "inner").drop("_s")
    return ordered(top_n_with_ties(candidates, "per", n), "per", "subresolution", "owner").select(
        "subresolution", "per", "owner"
    )


def snapshot_tables(d: SupportData, snap: DataFrame | None = None) -> dict[str, DataFrame]:
    """The four share summaries, from `snap` when given, else from the prepared snapshot."""
    snap = d.snapshot if snap is None else snap
    return {
        "implementation_share_by_team": code_share_by_team_from(snap, IMPLEMENTATION),
        "platform_admin_share_by_team": code_share_by_team_from(snap, PLATFORM_ADMIN),
        "setup_fix_share_by_team": code_share_by_team_from(snap, SETUP_FIX),
        "top_subresolution_share": top_subresolution_share_from(snap),
    }


def run_snapshot_export(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write the snapshot of the tables in `data_dir`; see `write_snapshot`."""
    return write_snapshot(SupportData.from_dir(spark, data_dir), output_dir)


def write_snapshot(d: SupportData, output_dir: str) -> DataFrame:
    """Write the snapshot as CSV (header, missing values as NA) and the four
    share summaries as numbered CSV files; return the snapshot.

    The snapshot is written once as Parquet under `output_dir` (``table``) and
    the CSV and the summaries are read from that copy, so the de-duplicating
    shuffle runs once, nothing large stays cached, and a lost executor costs a
    re-read of files rather than a rerun of the joins.
    """
    out = output_dir.rstrip("/")
    write_table(d.snapshot, f"{out}/table")
    snap = d.spark.read.parquet(f"{out}/table")
    write_csv(snap, f"{out}/snapshot")
    for name, df in snapshot_tables(d, snap).items():
        order = [F.col("per").desc(), *[F.col(c).asc_nulls_last() for c in df.columns if c != "per"]]
        write_numbered_csv(df, f"{out}/{name}", order)
    return snap


def snapshot_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the snapshot and its share summaries into a fresh folder under the
    work folder; return the snapshot."""
    return run_snapshot_export(spark, data_dir, run_dir(spark, "snapshot_export"))


def _with_csv(shares: DataFrame, path: str, *ties: str) -> DataFrame:
    """`shares`, also written to `path` as CSV with a leading row number, greatest share first."""
    shares = write_once(shares.coalesce(1), "shares")
    write_numbered_csv(shares, path, [F.col("per").desc(), *[F.col(c).asc_nulls_last() for c in ties]])
    return shares


def implementation_share_by_team(spark: SparkSession, data_dir: str, csv_path: str | None = None) -> DataFrame:
    shares = code_share_by_team_from(SupportData.from_dir(spark, data_dir).snapshot, IMPLEMENTATION)
    return _with_csv(shares, csv_path or run_dir(spark, "implementation_share_by_team"), "team")


def platform_admin_share_by_team(spark: SparkSession, data_dir: str, csv_path: str | None = None) -> DataFrame:
    shares = code_share_by_team_from(SupportData.from_dir(spark, data_dir).snapshot, PLATFORM_ADMIN)
    return _with_csv(shares, csv_path or run_dir(spark, "platform_admin_share_by_team"), "team")


def setup_fix_share_by_team(spark: SparkSession, data_dir: str, csv_path: str | None = None) -> DataFrame:
    shares = code_share_by_team_from(SupportData.from_dir(spark, data_dir).snapshot, SETUP_FIX)
    return _with_csv(shares, csv_path or run_dir(spark, "setup_fix_share_by_team"), "team")


def top_subresolution_share(spark: SparkSession, data_dir: str, csv_path: str | None = None) -> DataFrame:
    shares = top_subresolution_share_from(SupportData.from_dir(spark, data_dir).snapshot)
    return _with_csv(shares, csv_path or run_dir(spark, "top_subresolution_share"), "subresolution", "owner")


# -- reference SQL (DuckDB) for the tests ----------------------------------------------------

SNAPSHOT_EXPORT_SQL = prepared_sql("SELECT * FROM snapshot")
IMPLEMENTATION_SHARE_BY_TEAM_SQL = prepared_sql(share_sql("snapshot", "team", "per", "subresolution = 'Implementation'"))
PLATFORM_ADMIN_SHARE_BY_TEAM_SQL = prepared_sql(share_sql("snapshot", "team", "per", "subresolution = 'Platform Admin'"))
SETUP_FIX_SHARE_BY_TEAM_SQL = prepared_sql(share_sql("snapshot", "team", "per", "subresolution = 'Setup Fix'"))
TOP_SUBRESOLUTION_SHARE_SQL = prepared_sql(
    "SELECT subresolution, per, owner FROM (SELECT *, rank() OVER (ORDER BY per DESC) AS rk FROM candidates) WHERE rk <= 15",
    f"""
shares AS ({share_sql("snapshot", "subresolution", "per")}),
candidates AS (SELECT DISTINCT s.subresolution, sh.per, s.owner
               FROM snapshot s JOIN shares sh ON s.subresolution IS NOT DISTINCT FROM sh.subresolution)""",
)
