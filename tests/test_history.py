"""Timecard versions: exports added late, twice or in any order."""

from __future__ import annotations

import datetime as dt
from itertools import permutations

from casetally.plans import lifecycles
from casetally.plans.history import add_to_history, stored_versions, timecard_sightings
from casetally.plans.prepared import SupportData
from casetally.sources.exports import TIMECARDS, typed_export
from exports import TIMECARD_SCHEMA, timecard_export


def test_history_does_not_depend_on_the_order_of_exports(spark, tmp_path):
    """Made-up exports: a code changes and later returns; one export repeats the timecard."""
    pulls = [dt.datetime(2021, month, 1, 12) for month in (3, 4, 5, 6)]
    codes = [["Setup Fix"], ["User Training", "Setup Fix"], ["User Training"], ["Setup Fix"]]
    exports = [
        spark.createDataFrame(
            timecard_export(f"r{i}.csv", pulled, [("SVC-1", "Ada Voss", "Solved", code, "3/1/2021") for code in shown]),
            TIMECARD_SCHEMA,
        )
        for i, (pulled, shown) in enumerate(zip(pulls, codes))
    ]
    expected = [
        (1, "Setup Fix", pulls[0], pulls[2], 2), (2, "User Training", pulls[2], pulls[3], 1), (3, "Setup Fix", pulls[3], None, 1),
    ]
    for n, order in enumerate(list(permutations(exports))[::11]):
        for export in (*order, order[0]):
            history = add_to_history(spark, str(tmp_path / str(n)), export)
        rows = history.orderBy("version").select("version", "subresolution", "valid_from", "valid_to", "exports").collect()
        assert [tuple(r) for r in rows] == expected


def test_versions_move_the_stored_sightings_once(spark, tmp_path):
    """A made-up export; its stored sightings are dealt by timecard once for all steps."""
    export = timecard_export("r.csv", dt.datetime(2021, 3, 1), [("SVC-1", "Ada Voss", "Solved", "Setup Fix", "3/1/2021")])
    sightings = timecard_sightings(typed_export(spark.createDataFrame(export, TIMECARD_SCHEMA), TIMECARDS))
    sightings.write.parquet(str(tmp_path / "sightings"))
    versions = stored_versions(spark.read.parquet(str(tmp_path / "sightings")))
    assert versions._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_lives_are_put_together_in_bounded_parts(spark, small_dir, monkeypatch):
    usual = lifecycles.time_to_coding(spark, small_dir).collect()
    monkeypatch.setattr(lifecycles, "RECORDS_PER_TASK", 20)
    records = SupportData.from_dir(spark, small_dir).versioned_timecards
    found = lifecycles.time_to_coding_from(records)
    assert f", {records.count() // 20 + 1}), REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
    assert found.collect() == usual
