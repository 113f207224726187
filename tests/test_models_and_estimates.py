"""Models are evaluated on held-out students; estimates against exact answers."""

from __future__ import annotations

import math

import pytest

from edusignal.plans import approx, reports
from edusignal.plans.silver import silver_tables


@pytest.fixture(scope="module")
def sf01(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="module")
def sf001(data_dir):
    return str(data_dir / "sf0.01")


def test_approx_daily_active_within_five_percent(spark, sf001):
    exact = {r["activity_date"]: r for r in reports.daily_active_students(spark, sf001).collect()}
    est = approx.approx_daily_active_students(spark, sf001).collect()
    assert {r["activity_date"] for r in est} == set(exact)
    for r in est:
        e = exact[r["activity_date"]]
        assert r["events"] == e["events"]
        assert abs(r["approx_active_students"] - e["active_students"]) <= 0.05 * e["active_students"]


def test_approx_quantiles_rank_error(spark, sf001):
    _, learning, _ = silver_tables(spark, sf001)
    values = {}
    for r in learning.select("subject", "duration_minutes").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in approx.approx_duration_quantiles_by_subject(spark, sf001).collect():
        vs = values[r["subject"]]
        n = len(vs)
        assert r["events"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in vs
            below = sum(1 for x in vs if x < v)
            at_or_below = sum(1 for x in vs if x <= v)
            assert below <= math.ceil((q + 0.01) * n)
            assert at_or_below >= math.floor((q - 0.01) * n)


def test_heavy_hitters_guarantees(spark, sf001):
    _, learning, _ = silver_tables(spark, sf001)
    exact = {r[0]: r[1] for r in learning.groupBy("student_code").count().collect()}
    n = sum(exact.values())
    got = {r[0]: r[1] for r in approx.approx_heavy_hitter_students(spark, sf001).collect()}
    assert len(got) <= 100
    assert all(code in got for code, c in exact.items() if c > 0.01 * n)
    assert all(abs(c - exact[code]) <= 0.001 * n for code, c in got.items())
