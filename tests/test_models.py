"""Queries without one fixed answer, checked against brute-force versions."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from casetally.plans import trends
from casetally.plans.prepared import SupportData
from casetally.plans.team_report import IMPLEMENTATION


def test_daily_volume_quantiles_rank_within_one_percent(spark, medium_dir):
    d = SupportData.from_dir(spark, medium_dir)
    got = {r.team: r for r in trends.approx_daily_volume_quantiles_from(d.svc_enriched).collect()}
    daily = d.svc_enriched.groupBy("team", "date").count().toPandas()
    assert set(got) == set(daily["team"])
    for team, grp in daily.groupby("team"):
        values = sorted(grp["count"])
        days = len(values)
        assert got[team].days == days
        for p, value in ((0.5, got[team].p50), (0.9, got[team].p90)):
            target = math.ceil(p * days)
            window = [values[r - 1] for r in range(1, days + 1) if abs(r - target) <= 0.01 * days]
            assert value in window


def test_handoff_adjusted_ratio_brute_force(spark, small_dir):
    d = SupportData.from_dir(spark, small_dir)
    got = {r.team: r for r in trends.handoff_adjusted_ratio_from(d.cases_daily, d.svc_enriched).collect()}
    cases = d.cases_daily.toPandas()
    svcs = d.svc_enriched.toPandas()
    for team, grp in cases.groupby("team", dropna=False):
        key = None if isinstance(team, float) else team
        mine = svcs[svcs["team"] == key] if key is not None else svcs[svcs["team"].isna()]
        handoffs = int((mine["subresolution"] == IMPLEMENTATION).sum())
        row = got[key]
        assert row.total_cases == len(grp)
        assert row.handoffs == handoffs
        if len(mine):
            assert math.isclose(row.adjusted_svcs_per_100_cases, round(len(mine) / (len(grp) + handoffs) * 100, 3), abs_tol=1e-3)


def test_volume_regression_matches_least_squares(spark, medium_dir):
    d = SupportData.from_dir(spark, medium_dir)
    rows = trends.volume_regression_rows(d, "team").dropna().toPandas()
    x = np.column_stack([rows["cases"].astype(float), rows["tenure_months"].astype(float), np.ones(len(rows))])
    beta, *_ = np.linalg.lstsq(x, rows["svcs"].astype(float), rcond=None)
    fit = {r.term: r.estimate for r in trends.svc_volume_regression_from(d, "team").collect()}
    for term, value in zip(("cases", "tenure_months", "intercept"), beta):
        assert math.isclose(fit[term], value, rel_tol=1e-6, abs_tol=1e-6)


def test_regression_rows_hold_an_analyst_once_a_month(spark, small_dir):
    d = SupportData.from_dir(spark, small_dir)
    assert not d.roster_teams(False).groupBy("analyst").count().where("count > 1").isEmpty()
    assert trends.volume_regression_rows(d).groupBy("unit", "month").count().where("count > 1").isEmpty()


def test_regression_on_collinear_inputs_has_no_standard_errors(spark, small_dir, monkeypatch):
    rows = spark.createDataFrame([("a", float(i), i, float(i)) for i in range(9)], "unit string, svcs double, cases int, tenure_months double")
    monkeypatch.setattr(trends, "volume_regression_rows", lambda d, level: rows)
    fit = trends.svc_volume_regression_from(SupportData.from_dir(spark, small_dir)).collect()
    assert len(fit) == 3 and all(r.std_error is None and r.t_value is None for r in fit)


def test_regression_computes_its_rows_once(spark, small_dir, monkeypatch):
    computed = spark.sparkContext.accumulator(0)

    def count(x):
        computed.add(1)
        return x

    counted = F.udf(count, "double").asNondeterministic()  # so that a filter doesn't copy it
    rows = spark.createDataFrame([("a", float(i * i % 7), i, float(i % 4)) for i in range(20)], "unit string, svcs double, cases int, tenure_months double")
    monkeypatch.setattr(trends, "volume_regression_rows", lambda d, level: rows.withColumn("svcs", counted("svcs")))
    assert trends.svc_volume_regression_from(SupportData.from_dir(spark, small_dir)).first().n == 20
    assert computed.value == 20
