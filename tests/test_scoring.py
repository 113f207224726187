"""Scoring thresholds at their boundaries."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from edusignal.plans.gold import derive_scores

ANCHOR = dt.datetime(2024, 6, 1, 12, 0, 0)

# 7d, 30d, minutes, quizzes, orders, revenue, age -> segment, risk, score, band
CASES = [
    (5, 12, 180, 3, 1, "3000.00", 30, "high", False, 75, "immediate_action"),
    (5, 12, 180, 3, 0, "0.00", 31, "high", False, 70, "immediate_action"),
    (5, 11, 180, 3, 0, "0.00", 30, "medium", False, 65, "follow_up"),
    (4, 12, 179, 2, 1, "2999.99", 31, "medium", False, 45, "follow_up"),
    (2, 5, 60, 1, 1, "1000.00", 90, "medium", False, 40, "monitor"),
    (3, 4, 180, 3, 0, "0.00", 60, "low", True, 70, "immediate_action"),
    (1, 20, 59, 0, 1, "999.99", 59, "low", False, 15, "low_priority"),
    (0, 1, 0, 0, 0, "0.00", 59, "low", False, 20, "monitor"),
    (0, 0, 180, 3, 0, "0.00", 30, "inactive", True, 55, "follow_up"),
    (0, 0, 0, 0, 0, "0.00", 29, "inactive", False, 15, "low_priority"),
    (0, 0, 0, 0, 0, "0.00", -3, "inactive", False, 15, "low_priority"),
    (0, 0, 0, 0, 1, "0.00", None, "inactive", False, 0, "low_priority"),
]

SCHEMA = StructType([
    StructField("student_code", StringType()),
    StructField("lead_created_at", TimestampType()),
    StructField("events_last_7d", LongType()),
    StructField("events_last_30d", LongType()),
    StructField("total_learning_minutes", LongType()),
    StructField("quiz_submit_events", LongType()),
    StructField("total_paid_orders", LongType()),
    StructField("total_revenue", DecimalType(22, 2)),
])


def test_scoring_boundaries(spark):
    rows = []
    for i, (d7, d30, mins, quiz, orders, revenue, age, *_rest) in enumerate(CASES):
        created = None if age is None else ANCHOR - dt.timedelta(days=age)
        rows.append((f"S{i:02d}", created, d7, d30, mins, quiz, orders, Decimal(revenue)))
    profile = spark.createDataFrame(rows, SCHEMA)
    scored = derive_scores(profile, F.lit(ANCHOR).cast("timestamp")).orderBy("student_code").collect()
    got = [(r["engagement_segment"], r["risk_flag"], r["lead_priority_score"], r["lead_priority_band"])
           for r in scored]
    assert got == [c[7:] for c in CASES]
    assert [r["lead_age_days"] for r in scored] == [c[6] for c in CASES]
