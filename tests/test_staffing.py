"""Ratio ranges, level shifts, name suggestions and case links on small made-up tables."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest

from casetally.plans import case_links, csv_reports, staffing

DAY = dt.date(2020, 8, 3)  # a Monday


def test_ranges_hold_what_all_draws_give(spark):
    """A team of five has 3,125 equally likely draws, few enough to list."""
    staff = {"A": (4, 1), "B": (2, 5), "C": (9, 3), "D": (1, 0), "E": (0, 2)}
    rows = lambda i: [(n, "Small") for n, counts in staff.items() for _ in range(counts[i])]
    cases = spark.createDataFrame(rows(0) + [("F", None), ("G", "Quiet")], "analyst string, team string")
    svcs = spark.createDataFrame(rows(1) + [("H", "Caseless")], "analyst string, team string")
    ratios = []
    for drawn in itertools.product(staff.values(), repeat=5):
        c, s = (sum(x[i] for x in drawn) for i in (0, 1))
        ratios += [s / c * 100] if c else []
    found = {r["team"]: r for r in staffing.team_ratio_ranges_from(cases, svcs).collect()}
    assert set(found) == {"Small", "Quiet"}
    small = found["Small"]
    assert (small["analysts"], small["ratio"]) == (5, pytest.approx(11 / 16 * 100))
    assert np.percentile(ratios, 1) <= small["low"] <= np.percentile(ratios, 4)
    assert np.percentile(ratios, 96) <= small["high"] <= np.percentile(ratios, 99)
    assert tuple(found["Quiet"])[1:] == (1, 0.0, 0.0, 0.0)
    again = staffing.team_ratio_ranges_from(cases.repartition(7), svcs.orderBy("analyst")).collect()
    assert {r["team"]: r for r in again} == found


def _cheapest(counts: list[float]) -> tuple[float, int]:
    """Least cost and number of runs over every way to cut a short series."""
    n = len(counts)
    noise = sum((b - a) ** 2 for a, b in zip(counts, counts[1:])) / max(1, n - 1) / 2
    best = None
    for cuts in itertools.product((0, 1), repeat=n - 1):
        edges = [0, *[i + 1 for i, c in enumerate(cuts) if c], n]
        spread = sum(np.var(counts[s:e]) * (e - s) for s, e in zip(edges, edges[1:]))
        key = (round(spread + 3 * noise * math.log(n) * (len(edges) - 1), 6), len(edges) - 1)
        best = min(best or key, key)
    return best


def test_level_runs_equal_enumeration():
    rng = np.random.default_rng(1)
    for _ in range(40):
        counts = rng.integers(0, 4, rng.integers(1, 10))
        counts[len(counts) // 2 :] += rng.integers(0, 12)
        runs = staffing.level_runs(counts.astype(float))
        assert [s for s, _ in runs] == [0, *[e for _, e in runs[:-1]]] and runs[-1][1] == len(counts)
        noise = np.mean(np.diff(counts) ** 2) / 2 if len(counts) > 1 else 0
        spread = sum(np.var(counts[s:e]) * (e - s) for s, e in runs)
        assert (pytest.approx(spread + 3 * noise * np.log(len(counts)) * len(runs), abs=1e-5), len(runs)) == _cheapest(counts.tolist())
    assert staffing.level_runs(np.full(30, 7.0)) == [(0, 30)]


def test_planted_shift_is_found(spark):
    weeks = [(team, DAY + dt.timedelta(weeks=w, days=w % 7)) for w in range(12) for team, n in ((None, 3), ("Small", 2 + w % 2 + 9 * (w >= 5))) for _ in range(n)]
    rows = spark.createDataFrame([*weeks, ("Late", dt.date(2021, 6, 30))], "team string, date date")
    found = staffing.case_level_shifts_from(rows, dt.date(2020, 8, 1), dt.date(2020, 10, 27)).collect()
    week = lambda n: DAY + dt.timedelta(weeks=n)
    assert [tuple(r)[:3] for r in found] == [("Small", week(0), week(4)), ("Small", week(5), week(11)), (None, week(0), week(11))]
    assert found[0]["change"] is None and found[1]["change"] == pytest.approx(81 / 7 - 12 / 5)


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggestions_equal_comparing_all_names(spark):
    """Names are invented; owners are roster names with random changes."""
    rng = np.random.default_rng(2)
    name = lambda: " ".join("".join(rng.choice(list("aeéiklmnor"), rng.integers(2, 7))).title() for _ in range(2))
    listed = sorted({name() for _ in range(60)} | {"Al B", "É Z"})
    owners = set()
    for original in listed * 4:
        letters = list(original)
        for _ in range(rng.integers(0, 4)):
            at = rng.integers(0, len(letters))
            letters[at : at + rng.integers(0, 2)] = [str(rng.choice(list("aeé mr")))] * rng.integers(0, 2)
            letters = letters or ["x"]
        owners.add("".join(letters).strip() or "x")
    owners |= {listed[3].upper(), listed[4].replace(" ", "  ")}
    plain = lambda s: " ".join(s.lower().split())
    expected = set()
    for owner in owners - set(listed):
        apart = {n: _edits(plain(owner), plain(n)) for n in listed}
        expected |= {(owner, n, d, 2, 1) for n, d in apart.items() if d == min(apart.values()) <= 2}
    roster = spark.createDataFrame([(*n.split(" "), "L2") for n in listed] * 2, "first string, last string, team string")
    rows = spark.createDataFrame([(o,) for o in sorted(owners)] + [(None,)], "analyst string")
    found = staffing.roster_name_suggestions_from(rows.union(rows), rows, roster).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_latest_case_of_a_busy_analyst(spark):
    """One analyst owns most records; links equal a search over all cases."""
    rng = np.random.default_rng(3)
    day = lambda: None if rng.random() < 0.1 else DAY + dt.timedelta(days=int(rng.integers(0, 40)))
    owner = lambda: str(rng.choice(["Busy One", "Busy One", "Busy One", "Ann B", "ann b"])) if rng.random() < 0.95 else None
    cases = [(None if rng.random() < 0.1 else f"{i:04}", owner(), day()) for i in range(200)]
    timecards = [(f"f{i % 3}", i, f"S{i}", owner(), day()) for i in range(300)]
    found = case_links.timecard_latest_case_from(
        spark.createDataFrame(timecards, "export_file string, line_no long, svc string, analyst string, date date"),
        spark.createDataFrame(cases, "case_number string, analyst string, date date"),
    )
    expected = set()
    for row in timecards:
        fits = [(d, n) for n, a, d in cases if n and d and row[3] and row[4] and a == row[3] and d <= row[4]]
        d, n = max(fits, default=(None, None))
        expected.add((*row, n, d, (row[4] - d).days if d else None))
    assert {tuple(r) for r in found.collect()} == expected


def test_reports_from_csv_write_every_table(spark, small_dir, tmp_path):
    names = ("timecard_csv_files", "case_csv_files", "roster", "staff_dates", "resolution_owners")
    tables = [spark.read.parquet(f"{small_dir}/{n}.parquet") for n in names]
    scorecard = csv_reports.run_reports_from_csv(spark, *tables, str(tmp_path))
    assert scorecard.count() > 0
    written = {p.name for p in (tmp_path / "team_report").iterdir()}
    assert {"team_scorecard", "assignee_share", "ratio_by_month_number_enterprise"} <= written
    for path in ("snapshot/snapshot", "snapshot/top_subresolution_share", "exploratory_report/share_by_resolution"):
        assert (tmp_path / path / "_SUCCESS").exists()
    assert spark.read.parquet(str(tmp_path / "timecards/rejected_files")).count() > 0


def test_timecards_stay_in_place_when_linked(spark, small_dir):
    plan = case_links.timecard_latest_case(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
