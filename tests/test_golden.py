"""A small end-to-end case worked out by hand: 29 raw rows give 4 Gold rows."""

from __future__ import annotations

from decimal import Decimal

import pytest

from edusignal.plans import gold, silver
from tests.golden_rows import LEADS, LEARNING, SALES
from tests.helpers import rows_of, ts, write_raw

D = Decimal
EXPECTED_GOLD = [
    ("STU000001", "Ada", "0812345678", "North", "10", ts("2024-03-05 09:00:00"), "facebook",
     5, 180, 2, 5, 3, 3, D("3010.01"), ts("2024-03-10 10:00:00"), ts("2024-03-12 00:00:00"),
     "medium", True, 26, False, 60, "follow_up"),
    ("STU000002", "Bo", "0811112222", "South", "11", ts("2024-03-01 23:59:00"), "line",
     1, 60, 0, 0, 0, 0, D("0.00"), None, None, "inactive", False, 30, True, 40, "monitor"),
    ("STU000003", "Cy", None, "East", "12", ts("2024-01-31 10:00:00"), "school_fair",
     1, 12, 0, 1, 0, 0, D("0.00"), None, None, "low", False, 60, True, 40, "monitor"),
    ("STU000004", "Di", None, "West", "10", None, None,
     0, 0, 0, 0, 0, 1, D("0.00"), None, None, "inactive", True, None, False, 0, "low_priority"),
]


@pytest.fixture()
def golden_root(spark, scratch):
    return write_raw(spark, scratch, LEADS, LEARNING, SALES)


def test_silver_counts(spark, golden_root):
    leads, learning, sales = silver.silver_tables(spark, golden_root)
    assert (leads.count(), learning.count(), sales.count()) == (4, 8, 6)


def test_gold_matches_hand_worked_rows(spark, golden_root):
    result = gold.student_360(spark, golden_root)
    assert result.columns == list(gold.STUDENT_360_COLUMNS)
    assert rows_of(result) == sorted(EXPECTED_GOLD, key=lambda r: r[0])


def test_anchor_comes_from_a_student_without_lead(spark, golden_root):
    assert gold.activity_anchor(spark, golden_root).first()[0] == ts("2024-03-31 12:00:00")


def test_gold_does_not_depend_on_process_time_zone(spark, golden_root, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    result = gold.student_360(spark, golden_root)
    assert rows_of(result) == sorted(EXPECTED_GOLD, key=lambda r: r[0])


def test_empty_learning_makes_everyone_inactive(spark, scratch):
    root = write_raw(spark, scratch, LEADS, [], SALES)
    rows = {r["student_code"]: r for r in gold.student_360(spark, root).collect()}
    assert {r["engagement_segment"] for r in rows.values()} == {"inactive"}
    assert all(r["lead_age_days"] is None and r["risk_flag"] is False for r in rows.values())


def test_explicit_anchor_excludes_later_events(spark, golden_root):
    df = gold.student_360_at_anchor(spark, golden_root, anchor="2024-03-30 12:00:00")
    ada = df.where("student_code = 'STU000001'").first()
    # 2024-03-31 09:00 lies after the anchor: in neither window, but still a lifetime event.
    # 7 days back reaches 2024-03-23 12:00 (03-30 and 03-24 count); 30 days back 2024-02-29 12:00.
    assert (ada["events_last_7d"], ada["events_last_30d"], ada["total_learning_events"]) == (2, 4, 5)


def test_score_breakdown_sums_to_score(spark, golden_root):
    df = gold.priority_score_breakdown(spark, golden_root)
    for r in df.collect():
        terms = [r[c] for c in gold.SCORE_TERM_COLUMNS]
        assert sum(terms) == r["lead_priority_score"]
