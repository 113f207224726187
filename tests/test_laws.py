"""Relations that must hold between queries, checked on the odd copy of the tables
(nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from edusignal.plans import gold, quality, refresh, reports, silver
from tests.helpers import rows_of


@pytest.fixture(scope="module")
def odd(data_dir):
    return str(data_dir / "odd")


def _total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_orphan_and_gold_events_add_up_to_silver(spark, odd):
    orphans = _total(quality.orphan_activity_report(spark, odd), "events")
    in_gold = _total(gold.student_360(spark, odd), "total_learning_events")
    assert orphans + in_gold == silver.learning_silver(spark, odd).count()


def test_segment_band_summary_covers_every_lead(spark, odd):
    assert _total(reports.segment_band_summary(spark, odd), "students") == silver.leads_silver(spark, odd).count()


def test_platform_shares_sum_to_one(spark, odd):
    sums = reports.platform_monthly_mix(spark, odd).groupBy("month").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in sums)


def test_rolling_window_never_below_the_day(spark, odd):
    daily = {r["activity_date"]: r["active_students"] for r in reports.daily_active_students(spark, odd).collect()}
    for r in reports.rolling_7d_active_students(spark, odd).collect():
        assert r["active_students_7d"] >= daily.get(r["activity_date"], 0)


def test_cohort_activity_within_cohort_size(spark, odd):
    bad = reports.weekly_lead_cohort_activity(spark, odd).where(F.col("active_students") > F.col("cohort_size"))
    assert bad.count() == 0


def test_corrections_bound_the_plain_rollups(spark, odd):
    plain = {r[0]: r[1] for r in gold.revenue_rollup(spark, odd).select("student_code", "total_paid_orders").collect()}
    for r in gold.deduplicated_revenue_rollup(spark, odd).collect():
        assert r["total_paid_orders"] <= plain[r["student_code"]]
    quiz = {r[0]: r[1] for r in gold.quiz_submit_counts(spark, odd).collect()}
    for r in gold.trimmed_quiz_submit_counts(spark, odd).collect():
        assert r["quiz_submit_events"] >= quiz[r["student_code"]]


def test_back_dated_gold_at_the_real_anchor_is_gold(spark, odd):
    anchor = gold.activity_anchor(spark, odd).first()[0]
    at_anchor = gold.student_360_at_anchor(spark, odd, anchor=anchor.strftime("%Y-%m-%d %H:%M:%S"))
    assert rows_of(at_anchor) == rows_of(gold.student_360(spark, odd))


def test_quarantine_matches_rejection_report(spark, odd, scratch):
    quarantine = refresh.learning_quarantine(spark, odd, f"{scratch}/layers")
    by_reason = {r["reason"]: r["count"] for r in quarantine.groupBy("reason").count().collect()}
    report = {r["reason"]: r["rows"] for r in quality.rejected_rows_report(spark, odd).collect()
              if r["dataset"] == "learning" and r["reason"] != "kept"}
    assert by_reason == report
