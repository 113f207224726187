"""Single steps of the Silver and Gold builds, exposed as queries over whole tables.

They let a reader inspect one rule at a time: a filter on its own, one join before
the zero fill, or one derived Gold column with the inputs it is computed from.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edusignal.functions import EVENT_SLASH_FORMAT, LEAD_SLASH_FORMAT, parse_strict_timestamp, trim_spaces
from edusignal.operators import rollups
from edusignal.plans.gold import attach_metrics, build_student_360
from edusignal.plans.silver import silver_tables, typed_learning
from edusignal.session import use_utc
from edusignal.sources.raw import RAW_TABLES, read_raw


def trim_keys(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every distinct raw key value (student codes of all tables, order ids) and its
    space-trimmed form, with row counts."""
    parts = []
    for dataset, table in RAW_TABLES.items():
        columns = ("student_code", "order_id") if dataset == "sales" else ("student_code",)
        raw = read_raw(spark, raw_root, dataset)
        for column in columns:
            parts.append(raw.select(F.lit(table).alias("table_name"), F.lit(column).alias("key_column"),
                                    F.col(column).alias("raw_value")))
    counts = reduce(DataFrame.unionByName, parts).groupBy("table_name", "key_column", "raw_value").agg(
        F.count(F.lit(1)).alias("rows"))
    return counts.select("table_name", "key_column", "raw_value", trim_spaces("raw_value").alias("trimmed_value"),
                         "rows")


def parse_timestamps(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every distinct raw lead and event time text with its strict parse (leads read
    the slash form day first, the learning app month first)."""
    use_utc(spark)
    leads = read_raw(spark, raw_root, "leads").select(
        F.lit("leads").alias("dataset"), F.col("lead_created_at").alias("raw_value")).distinct()
    events = read_raw(spark, raw_root, "learning").select(
        F.lit("learning").alias("dataset"), F.col("event_time").alias("raw_value")).distinct()
    return leads.select("dataset", "raw_value", parse_strict_timestamp("raw_value", LEAD_SLASH_FORMAT).alias(
        "parsed")).unionByName(events.select("dataset", "raw_value", parse_strict_timestamp(
            "raw_value", EVENT_SLASH_FORMAT).alias("parsed")))


def required_value_filter(spark: SparkSession, raw_root: str) -> DataFrame:
    """Typed raw learning events with a readable event time (the time rule alone)."""
    use_utc(spark)
    return typed_learning(read_raw(spark, raw_root, "learning")).where(F.col("event_time").isNotNull())


def non_negative_filter(spark: SparkSession, raw_root: str) -> DataFrame:
    """Typed raw learning events whose whole-minute duration is at least 0 (the
    duration rule alone; NULL durations go)."""
    use_utc(spark)
    return typed_learning(read_raw(spark, raw_root, "learning")).where(F.col("duration_minutes") >= 0)


def join_engagement(spark: SparkSession, raw_root: str) -> DataFrame:
    """Silver leads left-joined to the engagement rollup, before any zero fill."""
    leads, learning, _ = silver_tables(spark, raw_root)
    return leads.join(rollups.engagement_rollup(learning), "student_code", "left")


def join_revenue(spark: SparkSession, raw_root: str) -> DataFrame:
    """The engagement join further left-joined to the revenue rollup, before any zero fill."""
    leads, learning, sales = silver_tables(spark, raw_root)
    revenue = rollups.revenue_rollup(rollups.paid_orders(sales))
    return leads.join(rollups.engagement_rollup(learning), "student_code", "left").join(
        revenue, "student_code", "left")


def fill_missing_metrics(spark: SparkSession, raw_root: str) -> DataFrame:
    """The joined profile with missing counts and sums set to 0 (purchase times stay NULL)."""
    leads, learning, sales = silver_tables(spark, raw_root)
    revenue = rollups.revenue_rollup(rollups.paid_orders(sales))
    return attach_metrics(leads, rollups.engagement_rollup(learning), revenue)


def _gold_columns(spark: SparkSession, raw_root: str, *columns: str) -> DataFrame:
    return build_student_360(*silver_tables(spark, raw_root)).select("student_code", *columns)


def engagement_segment(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each lead's segment with the two trailing counts it is derived from."""
    return _gold_columns(spark, raw_root, "events_last_7d", "events_last_30d", "engagement_segment")


def paying_flag(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each lead's paying flag with its paid order count."""
    return _gold_columns(spark, raw_root, "total_paid_orders", "is_paying_student")


def lead_age(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each lead's age in UTC calendar days at the anchor."""
    return _gold_columns(spark, raw_root, "lead_created_at", "lead_age_days")


def risk_flag(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each lead's risk flag with its segment and age."""
    return _gold_columns(spark, raw_root, "engagement_segment", "lead_age_days", "risk_flag")


def priority_score(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each lead's priority score."""
    return _gold_columns(spark, raw_root, "lead_priority_score")


def priority_band(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each lead's priority band with its score."""
    return _gold_columns(spark, raw_root, "lead_priority_score", "lead_priority_band")

