"""Value-mapping reports: how every distinct raw value of a column is cleaned.

Each is one aggregate over the raw table grouped by the raw value (NULL is a value
of its own), so the cleaning rule is evaluated once per distinct value after the
partial aggregate, not once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edusignal.functions import (
    EVENT_SLASH_FORMAT,
    LEAD_SLASH_FORMAT,
    canonical_timestamp_text,
    categorize_channel,
    normalize_event_name,
    normalize_phone,
    parse_amount,
    parse_duration_minutes,
    parse_lenient_timestamp,
    parse_strict_timestamp,
    try_double,
    try_int,
)
from edusignal.plans.silver import (
    sales_keys_valid,
    successful_payment,
    zero_trial_amount,
)
from edusignal.session import use_utc
from edusignal.sources.raw import read_raw


def value_counts(raw: DataFrame, column: str, alias: str) -> DataFrame:
    """Distinct raw values of ``column`` (NULL included) with their row counts."""
    return raw.groupBy(F.col(column).alias(alias)).agg(F.count(F.lit(1)).alias("rows"))


def normalize_phones(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every raw mobile phone value and its normalised ten-digit number."""
    counts = value_counts(read_raw(spark, raw_root, "leads"), "mobile_phone", "raw_phone")
    return counts.select("raw_phone", normalize_phone("raw_phone").alias("mobile_phone"), "rows")


def categorize_channels(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every raw source channel text and its channel label."""
    counts = value_counts(read_raw(spark, raw_root, "leads"), "source_channel", "raw_channel")
    return counts.select("raw_channel", categorize_channel("raw_channel").alias("source_channel"), "rows")


def normalize_event_names(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every raw event name and its normalised form."""
    counts = value_counts(read_raw(spark, raw_root, "learning"), "event_name", "raw_event_name")
    return counts.select(
        "raw_event_name", normalize_event_name("raw_event_name").alias("event_name"), "rows"
    )


def parse_lead_timestamps(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every raw lead creation text and its timestamp (day-first slash form)."""
    use_utc(spark)
    raw = read_raw(spark, raw_root, "leads")
    values = raw.select(F.col("lead_created_at").alias("raw_value")).distinct()
    return values.select(
        "raw_value", parse_strict_timestamp("raw_value", LEAD_SLASH_FORMAT).alias("lead_created_at")
    )


def parse_event_timestamps(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every raw event time text and its timestamp (month-first slash form)."""
    use_utc(spark)
    raw = read_raw(spark, raw_root, "learning")
    values = raw.select(F.col("event_time").alias("raw_value")).distinct()
    return values.select(
        "raw_value", parse_strict_timestamp("raw_value", EVENT_SLASH_FORMAT).alias("event_time")
    )


def canonical_timestamp_texts(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every raw lead creation text rewritten as canonical yyyy-MM-dd HH:mm:ss text."""
    use_utc(spark)
    raw = read_raw(spark, raw_root, "leads")
    values = raw.select(F.col("lead_created_at").alias("raw_value")).distinct()
    return values.select(
        "raw_value", canonical_timestamp_text("raw_value", LEAD_SLASH_FORMAT).alias("canonical_text")
    )


def parse_order_dates(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every raw order date text under Spark's lenient timestamp reading."""
    use_utc(spark)
    raw = read_raw(spark, raw_root, "sales")
    values = raw.select(F.col("order_date").alias("raw_value")).distinct()
    return values.select("raw_value", parse_lenient_timestamp("raw_value").alias("order_date"))


def cast_durations(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every raw duration text, its whole minutes and whether the event keeps it."""
    counts = value_counts(read_raw(spark, raw_root, "learning"), "duration_minutes", "raw_value")
    minutes = parse_duration_minutes("raw_value")
    return counts.select(
        "raw_value",
        minutes.alias("duration_minutes"),
        F.coalesce(minutes >= 0, F.lit(False)).alias("kept"),
        "rows",
    )


def cast_amounts(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every raw amount text and its two-decimal money value."""
    counts = value_counts(read_raw(spark, raw_root, "sales"), "amount", "raw_value")
    return counts.select("raw_value", parse_amount("raw_value").alias("amount"), "rows")


def safe_numeric_casts(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every raw duration text as a double and as an int, NULL instead of failing."""
    raw = read_raw(spark, raw_root, "learning")
    values = raw.select(F.col("duration_minutes").alias("raw_value")).distinct()
    return values.select(
        "raw_value", try_double("raw_value").alias("as_double"), try_int("raw_value").alias("as_int")
    )


def payment_status_filter(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every raw payment status and whether the exact rule keeps it."""
    counts = value_counts(read_raw(spark, raw_root, "sales"), "payment_status", "raw_status")
    return counts.select("raw_status", successful_payment(F.col("raw_status")).alias("kept"), "rows")


def zero_trial_amounts(spark: SparkSession, raw_root: str) -> DataFrame:
    """Money per raw product type before and after zeroing trial amounts, among
    sales rows with valid keys and a successful status."""
    raw = read_raw(spark, raw_root, "sales")
    valid = raw.where(sales_keys_valid(raw) & successful_payment(F.col("payment_status")))
    before = parse_amount("amount")
    after = zero_trial_amount(before, F.col("product_type"))
    zero = F.lit(0).cast("decimal(22,2)")
    return valid.groupBy("product_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(before), zero).alias("amount_before"),
        F.coalesce(F.sum(after), zero).alias("amount_after"),
    )

