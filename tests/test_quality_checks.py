"""Checks must notice faults, and samples must hold real rows."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from edusignal.plans import gold, quality, silver
from edusignal.sources.raw import read_raw
from tests.golden_rows import LEADS, LEARNING, SALES
from tests.helpers import write_raw

# One deliberate fault per check, put into the first student's Gold row.
FAULTS = {
    "window_counts_ordered": {"events_last_7d": 10**6},
    "quiz_within_events": {"quiz_submit_events": 10**6},
    "counts_non_negative": {"total_learning_minutes": -1},
    "revenue_present": {"total_revenue": None},
    "paying_flag_matches_orders": {"is_paying_student": None},
    "score_multiple_of_5_in_range": {"lead_priority_score": 7},
    "segment_matches_rule": {"engagement_segment": "unknown"},
    "band_matches_rule": {"lead_priority_band": "unknown"},
}


def test_each_invariant_check_notices_its_fault(spark, scratch):
    raw = write_raw(spark, f"{scratch}/raw", LEADS, LEARNING, SALES)
    codes = silver.leads_silver(spark, raw).select("student_code")
    good = spark.createDataFrame(gold.student_360(spark, raw).collect(), gold.student_360(spark, raw).schema)
    first = good.agg(F.min("student_code")).first()[0]
    assert quality.invariant_failures(good, codes).count() == 0
    for check, fault in FAULTS.items():
        bad = good
        for column, value in fault.items():
            kind = good.schema[column].dataType
            bad = bad.withColumn(column, F.when(F.col("student_code") == first, F.lit(value).cast(kind)).otherwise(F.col(column)))
        assert (first, check) in {tuple(r) for r in quality.invariant_failures(bad, codes).collect()}
    found = {tuple(r) for r in quality.invariant_failures(good.union(good.where(F.col("student_code") == first)), codes).collect()}
    assert found == {(first, "student_code_unique")}
    found = {tuple(r) for r in quality.invariant_failures(good.where(F.col("student_code") != first), codes).collect()}
    assert found == {(first, "codes_match_leads_silver")}


def test_bounded_sample_holds_rows_of_the_table(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    sample = Counter(map(tuple, quality.bounded_sample(spark, root).collect()))
    table = Counter(map(tuple, read_raw(spark, root, "learning").collect()))
    assert sample.total() == 100 and not sample - table
