"""Approximate reports for very long histories: bounded state per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edusignal.operators.sketches import heavy_hitters
from edusignal.plans.silver import clean_learning
from edusignal.session import use_utc
from edusignal.sources.raw import read_raw

# HyperLogLog++ relative standard deviation for daily distinct students.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def _learning(spark: SparkSession, raw_root: str) -> DataFrame:
    use_utc(spark)
    return clean_learning(read_raw(spark, raw_root, "learning"))


def approx_daily_active_students(spark: SparkSession, raw_root: str) -> DataFrame:
    """Exact events and HyperLogLog-estimated distinct students per UTC day."""
    learning = _learning(spark, raw_root)
    return learning.groupBy(F.to_date("event_time").alias("activity_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("student_code", rsd=DISTINCT_RSD).alias("approx_active_students"),
    )


def approx_duration_quantiles_by_subject(spark: SparkSession, raw_root: str) -> DataFrame:
    """Median, 90th and 99th percentile duration per subject from a mergeable
    quantile summary (no global sort)."""
    learning = _learning(spark, raw_root)
    q = F.percentile_approx("duration_minutes", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return learning.groupBy("subject").agg(F.count(F.lit(1)).alias("events"), q.alias("q")).select(
        "subject", "events",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def approx_heavy_hitter_students(spark: SparkSession, raw_root: str, top: int = 100) -> DataFrame:
    """Students with the most events, found with bounded-memory summaries."""
    learning = _learning(spark, raw_root)
    return heavy_hitters(learning, "student_code", top=top)
