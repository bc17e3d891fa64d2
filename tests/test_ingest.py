"""Export ingest: column checks, footers and idempotent upserts of exports."""

from __future__ import annotations

import datetime as dt

import pytest

from casetally.operators.current import latest_export_rows
from casetally.plans.ingest import merge_current, upsert_export
from casetally.sources.exports import TIMECARDS, file_ends, footer_cutoffs, ingest
from casetally.sources.versioned import committed_versions, read_current
from exports import TIMECARD_SCHEMA, timecard_export

JUNE = dt.datetime(2021, 6, 1, 12, 0)
JULY = dt.datetime(2021, 7, 1, 12, 0)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_missing_column_is_named(spark):
    df = spark.createDataFrame(timecard_export("a.csv", JUNE, [("SVC-1", "Ada Voss", "Solved", "Setup Fix", "6/1/2021")]), TIMECARD_SCHEMA)
    with pytest.raises(ValueError, match="assigned_to"):
        ingest(df.drop("assigned_to"), TIMECARDS).collect()


def test_footer_dropped_and_short_file_contributes_nothing(spark):
    rows = timecard_export("a.csv", JUNE, [("SVC-1", "Ada Voss", "Solved", "Setup Fix", "6/1/2021")] * 3)
    # A made-up export of five records only: all of them count as footer.
    rows += [("SVC-9", "Ada Voss", None, None, None, None, "6/2/2021", None, "b.csv", i, JUNE) for i in range(1, 6)]
    out = ingest(spark.createDataFrame(rows, TIMECARD_SCHEMA), TIMECARDS)
    assert out.count() == 3
    assert {r.export_file for r in out.collect()} == {"a.csv"}


def test_upsert_is_idempotent_and_order_free(spark, tmp_path):
    older = spark.createDataFrame(
        timecard_export("r1.csv", JUNE, [("SVC-1", "Ada Voss", "Solved", "Setup Fix", "6/1/2021"),
                                          ("SVC-2", "Bo Lin", "Referred", None, "6/1/2021"),
                                          ("SVC-2", "Bo Lin", "Referred", None, "6/1/2021")]),
        TIMECARD_SCHEMA,
    )
    newer = spark.createDataFrame(
        timecard_export("r2.csv", JULY, [("SVC-1", "Ada Voss", "Referred", "Implementation", "6/1/2021")]),
        TIMECARD_SCHEMA,
    )
    table = str(tmp_path / "current")
    for export in (newer, older, newer, older):
        upsert_export(spark, table, export, TIMECARDS)
    assert committed_versions(spark, table) == [1, 2, 3, 4]
    got = _rows(read_current(spark, table).select("svc", "resolution", "export_file"))
    # SVC-2 appears twice in its only export and stays repeated.
    assert got == [("SVC-1", "Referred", "r2.csv"), ("SVC-2", "Referred", "r1.csv"), ("SVC-2", "Referred", "r1.csv")]
    batch = merge_current(None, ingest(older.unionByName(newer), TIMECARDS), TIMECARDS)
    assert _rows(batch) == _rows(read_current(spark, table))


def test_only_file_ends_are_ranked_for_footers(spark):
    """Without gaps five lines of a file are ranked; gaps and short files keep their true footers."""
    lines = {"even": range(1, 1001), "gaps": [1, 2, 3, 10, 20, 30, 31, 40], "fives": range(5, 100, 5), "short": [1, 2, 3]}
    raw = spark.createDataFrame([(f, n) for f, found in lines.items() for n in found] + [("even", 1000)], "export_file string, line_no long")
    ranked = {r["export_file"]: r["count"] for r in file_ends(raw).groupBy("export_file").count().collect()}
    assert ranked["even"] == 6
    assert {r.export_file: r.footer_from for r in footer_cutoffs(raw).collect()} == {"even": 996, "gaps": 10, "fives": 75, "short": 1}


def test_latest_rows_by_file_number(spark):
    """Repeated records and missing ids stay as their latest file has them."""
    rows = [("a", 1, 1), ("a", 3, 2), ("a", 3, 2), ("b", 2, 3), ("b", 2, 4), (None, 1, 5), (None, 2, 6), (None, 2, 7), ("", 1, 8), ("c", 3, 9)]
    latest = {}
    for key, version, _ in rows:
        latest[key] = max(version, latest.get(key, 0))
    found = latest_export_rows(spark.createDataFrame(rows, "id string, version long, line long"), "id", version=("version",))
    assert sorted(map(tuple, found.collect()), key=str) == sorted((r for r in rows if r[1] == latest[r[0]]), key=str)
