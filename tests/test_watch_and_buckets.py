"""The export watch over split, late and replayed files, and current tables in buckets."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from casetally.plans import buckets
from casetally.sources.exports import TIMECARDS
from casetally.sources.locations import work_root
from casetally.streaming import watch
from exports import TIMECARD_SCHEMA, timecard_export

MONDAY = dt.datetime(2021, 1, 4, 6)
CASE_SCHEMA = "case_number string, case_owner string, opened_date string, export_file string, line_no long, pulled_at timestamp"


def _records(n: int, day: int, name: str) -> list[tuple]:
    rows = [(f"SVC-{i}", "Ann B", "Solved", "Setup Fix", "1/2/2021") for i in range(n)]
    return timecard_export(name, MONDAY + dt.timedelta(days=day), rows)


def test_alarms_clear_when_late_records_arrive(spark, tmp_path):
    """File b arrives in two parts with a replay between them; c comes three days late; d has no footer."""
    a, b, c, d = _records(130, 0, "a"), _records(200, 14, "b"), _records(3, 31, "c"), _records(9, 45, "d")[:9]
    frame = lambda rows: watch.watched_lines(spark.createDataFrame(rows, TIMECARD_SCHEMA), TIMECARDS)
    work = str(tmp_path / "watch")
    alarms = lambda: {(r.alarm, r.export_file): (r.missing, r.late_minutes) for r in watch.current_alarms(spark, work).collect()}
    assert alarms() == {}
    for batch_id, rows in [(0, c + b[150:]), (1, a), (1, a), (2, d)]:
        watch.apply_lines(spark, frame(rows), batch_id, work)
    late = {("overdue", "b"): (None, 3 * 24 * 60)}
    assert alarms() == late | {("incomplete", "b"): (150, None), ("incomplete", "d"): (0, None)}
    watch.apply_lines(spark, frame(b[:150]), 3, work)
    assert alarms() == late | {("incomplete", "d"): (0, None)}


def test_watch_resumes_from_its_checkpoint(spark, tmp_path):
    landing, work = str(tmp_path / "timecards"), str(tmp_path / "work")
    cases = str(tmp_path / "cases")
    spark.createDataFrame([("1", None, None, "x", 1, MONDAY + dt.timedelta(days=40))], CASE_SCHEMA).write.parquet(cases)
    for rows in (_records(20, 0, "a")[:10], _records(20, 0, "a")[10:]):
        spark.createDataFrame(rows, TIMECARD_SCHEMA).write.mode("append").parquet(landing)
        read = lambda path, schema: spark.readStream.schema(schema).parquet(path)
        watch.start_watch(spark, read(landing, TIMECARD_SCHEMA), read(cases, CASE_SCHEMA), work).awaitTermination()
        found = {(r.source, r.alarm): r.missing for r in watch.current_alarms(spark, work).collect()}
    assert found == {("support_cases", "incomplete"): 0, ("timecards", "overdue"): None}


def test_upsert_rewrites_only_touched_buckets(spark, tmp_path):
    table = str(tmp_path / "table")
    frame = lambda rows: spark.createDataFrame(rows, TIMECARD_SCHEMA)
    first, second = _records(300, 0, "a"), timecard_export("b", MONDAY + dt.timedelta(days=14), [("SVC-7", "Cy D", None, None, "1/3/2021")] * 2)
    assert len(buckets.upsert_buckets(spark, table, frame(first), TIMECARDS, 16)) == 16
    files = lambda: {os.path.join(p, f) for p, _, names in os.walk(table) for f in names if f.endswith(".parquet")}
    before = files()
    for _ in range(2):  # applying an export again changes nothing
        assert len(buckets.upsert_buckets(spark, table, frame(second), TIMECARDS, 16)) == 1
        rows = buckets.read_buckets(spark, table, TIMECARDS)
        assert rows.count() == 301
        assert [r.analyst for r in rows.where(F.col("svc") == "SVC-7").collect()] == ["Cy D"] * 2
    assert {os.path.dirname(f) for f in before ^ files()} == {os.path.dirname(f) for f in before - files()}
    assert len({os.path.dirname(f) for f in before ^ files()}) == 1
    assert buckets.upsert_buckets(spark, table, frame(first[:0]), TIMECARDS, 16) == []


def test_a_new_table_is_written_without_copies_beside_it(spark, tmp_path):
    copies = lambda: {name for name in os.listdir(work_root(spark)) if name.startswith("bucket-")}
    before, rows = copies(), spark.createDataFrame(_records(300, 0, "a"), TIMECARD_SCHEMA)
    assert len(buckets.upsert_buckets(spark, str(tmp_path / "table"), rows, TIMECARDS, 4)) == 4
    assert copies() == before
