"""Reading export and lookup CSV files: record numbers, pull times, footers."""

from __future__ import annotations

import csv
import datetime as dt
import io

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from casetally.plans.dashboard import SEGMENT_DASHBOARD_SQL, dashboard_from_csv
from casetally.plans.ingest import case_csv_ingest, timecard_csv_ingest
from casetally.plans.prepared import SupportData
from casetally.sources.csv_exports import (
    ROSTER_CSV_HEADER,
    csv_header,
    parse_export_files,
    read_export_csv,
    read_lookup_csv,
    rejected_files,
)
from casetally.sources.exports import CASES, TIMECARDS, ingest
from sqlcheck import assert_matches_sql

# Made-up case export: header, records (one with a quoted comma, one short), and the five-line footer.
HEADER = "Case Number,Case Owner,Opened Date\n"
FOOTER = '"Case report"\n"(c) Example Company"\n"Confidential"\n"Generated By: someone"\n"Example Company"\n'


def _write(path, n):
    lines = [f'{i:010d},"Voss, Ada",3/{1 + i % 28}/2021' for i in range(1, n + 1)]
    lines[1] = "0000000002,Bo Lin"
    path.write_text(HEADER + "\n".join(lines) + "\n" + FOOTER)


def test_export_csv_numbers_records_per_file(spark, tmp_path):
    _write(tmp_path / "report1612137600000.csv", 40)
    _write(tmp_path / "report1613347200000.csv", 7)
    raw = read_export_csv(spark, str(tmp_path), CASES)
    rows = raw.collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.export_file, []).append(r)
    assert sorted(len(v) for v in by_file.values()) == [12, 45]
    for records in by_file.values():
        assert sorted(r.line_no for r in records) == list(range(1, len(records) + 1))
        for r in records:
            if r.line_no <= len(records) - 5:
                assert r.case_number == f"{r.line_no:010d}"
    first = by_file["report1612137600000.csv"][0]
    assert first.pulled_at == dt.datetime(2021, 2, 1)
    short = [r for r in rows if r.case_number == "0000000002"]
    assert all(r.opened_date is None for r in short)
    typed = ingest(raw, CASES)
    assert typed.count() == 47
    assert typed.where(F.col("analyst") == "Voss, Ada").count() == 45


def test_export_csv_files_spread_over_tasks(spark, tmp_path):
    for day in range(4):
        _write(tmp_path / f"report{1612137600000 + day * 86400000}.csv", 3000)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        raw = read_export_csv(spark, str(tmp_path), CASES)
        assert raw.rdd.getNumPartitions() > 1
        data = raw.where(F.col("line_no") <= 3000).collect()
        assert all(r.case_number == f"{r.line_no:010d}" for r in data)
        assert len(data) == 12000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def _parsed(path: str, kind) -> list[tuple]:
    """The records of a table of CSV files, read by Python's csv module."""
    out = []
    for f in pq.read_table(path).to_pylist():
        lines = [r for r in csv.reader(io.StringIO(f["content"], newline="")) if r]
        if not set(csv_header(kind)) <= set(lines[0]):
            continue
        pulled = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(f["file_name"][6:-4]))
        for n, values in enumerate(lines[1:], start=1):
            named = dict(zip(lines[0], (v.strip(" \t\n\v\f\r") for v in values)))
            row = [None if named.get(c) in ("", "NA") else named.get(c) for c in csv_header(kind)]
            out.append((*row, f["file_name"], n, pulled))
    return out


@pytest.mark.parametrize("kind,query,table", [
    (TIMECARDS, timecard_csv_ingest, "timecard_csv_files"), (CASES, case_csv_ingest, "case_csv_files"),
], ids=["timecards", "cases"])
def test_whole_files_are_read_as_a_csv_reader_does(spark, small_dir, kind, query, table):
    got = [tuple(r) for r in query(spark, small_dir).collect()]
    expected = _parsed(f"{small_dir}/{table}.parquet", kind)
    assert sorted(got, key=lambda r: r[-3:-1]) == sorted(expected, key=lambda r: r[-3:-1])


def test_odd_files(spark):
    """Made-up file texts: missing, empty, header only, quotes that hold line breaks, a column renamed."""
    texts = {
        "a.csv": None, "b.csv": "", "c.csv": "Case Number,Case Owner,Opened Date",
        "report86400000.csv": '\r\n"Opened Date",Case Number,"Case Owner",Extra\r\n\r\n3/1/2021,7,"Voss, ""Ada""\r\n\r\nB",x\r\n,,NA\r\n""\r\n5',
        "e.csv": "Case Number,case owner,Opened Date\n1,Ada,3/1/2021\n",
    }
    files = spark.createDataFrame(list(texts.items()), "file_name string, content string")
    rows = [tuple(r) for r in parse_export_files(files, CASES).orderBy("line_no").collect()]
    where = ("report86400000.csv", dt.datetime(1970, 1, 2))
    assert rows == [
        ("7", 'Voss, "Ada"\r\n\r\nB', "3/1/2021", where[0], 1, where[1]),
        (None, None, None, where[0], 2, where[1]),
        (None, None, None, where[0], 3, where[1]),
        (None, None, "5", where[0], 4, where[1]),
    ]
    missing = {tuple(r) for r in rejected_files(files, CASES).collect()}
    assert missing == {(f, c) for f in ("a.csv", "b.csv") for c in csv_header(CASES)} | {("e.csv", "Case Owner")}


def test_dashboard_from_csv(spark, small_dir, tmp_path):
    """Equals the dashboard of record tables that hold the same exports; the window only adds or removes months."""
    for kind, table in ((TIMECARDS, "timecard_csv_files"), (CASES, "case_csv_files")):
        rows = _parsed(f"{small_dir}/{table}.parquet", kind)
        names = [*csv_header(kind).values(), "export_file", "line_no", "pulled_at"]
        pq.write_table(pa.table({n: [r[i] for r in rows] for i, n in enumerate(names)}), tmp_path / f"{kind.table}.parquet")
    for name in ("roster", "staff_dates", "resolution_owners"):
        pq.write_table(pq.read_table(f"{small_dir}/{name}.parquet"), tmp_path / f"{name}.parquet")
    usual = dashboard_from_csv(spark, small_dir)
    assert_matches_sql(usual, str(tmp_path), SEGMENT_DASHBOARD_SQL)
    moved = dashboard_from_csv(spark, small_dir, dt.date(2021, 5, 1), dt.date(2021, 9, 1)).collect()
    assert max(r.month for r in moved) > dt.date(2021, 6, 1)
    assert {r for r in moved if r.month < dt.date(2021, 7, 1)} == {r for r in usual.collect() if r.month >= dt.date(2021, 5, 1)}


def test_reports_straight_from_csv_paths(spark, tmp_path):
    """Made-up exports of one analyst."""
    _write(tmp_path / "report1612137600000.csv", 40)
    (tmp_path / "roster.txt").write_text('First,Last,Team\n"Voss,",Ada,Small\n')
    cases = str(tmp_path / "*.csv")
    data = SupportData.from_csv(spark, cases, cases, str(tmp_path / "roster.txt"))
    assert {(r.team, str(r.month)) for r in data.cases_monthly.collect()} == {("Small", "2021-03-01")}
    assert data.cases_monthly.count() == 39
    assert data.svc_monthly.count() == 0


def test_missing_csv_column_is_named(spark, tmp_path):
    (tmp_path / "roster.csv").write_text("First,Team\nAda,Small\n")
    with pytest.raises(ValueError, match="Last"):
        read_lookup_csv(spark, str(tmp_path / "roster.csv"), ROSTER_CSV_HEADER, "roster")
