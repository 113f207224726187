"""Further reports in the same domain: acquisition data quality, repeat purchases
and weekly study-session volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edusignal.functions import (
    LEAD_SLASH_FORMAT,
    categorize_channel,
    is_valid_student_code,
    normalize_phone,
    parse_strict_timestamp,
    trim_spaces,
)
from edusignal.operators import rollups
from edusignal.operators.ordering import first_per_key
from edusignal.operators.sessions import gap_sessions
from edusignal.plans.silver import clean_learning, clean_sales
from edusignal.session import use_utc
from edusignal.sources.raw import read_raw

REPEAT_WINDOW_DAYS = 90


def lead_source_data_quality(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per channel label of raw leads (NULL one group): rows, and how many have a
    valid student code, a normalisable mobile phone and a readable creation time."""
    use_utc(spark)
    raw = read_raw(spark, raw_root, "leads")
    flags = raw.select(
        categorize_channel("source_channel").alias("source_channel"),
        is_valid_student_code(trim_spaces("student_code")).alias("valid_code"),
        normalize_phone("mobile_phone").isNotNull().alias("valid_phone"),
        parse_strict_timestamp("lead_created_at", LEAD_SLASH_FORMAT).isNotNull().alias("valid_time"),
    )
    counts = flags.groupBy("source_channel").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("valid_code").alias("valid_code_rows"),
        F.count_if("valid_phone").alias("valid_phone_rows"),
        F.count_if("valid_time").alias("valid_time_rows"),
        F.count_if(F.col("valid_code") & F.col("valid_phone") & F.col("valid_time")).alias("complete_rows"),
    )
    return counts.withColumn("complete_share", F.col("complete_rows") / F.col("rows"))


def repeat_purchase_rate(spark: SparkSession, raw_root: str, window_days: int = REPEAT_WINDOW_DAYS) -> DataFrame:
    """Per product type of each student's first paid order: paying students, and how
    many placed another paid order (a different order id) within ``window_days``
    after it. Orders without a date are left out."""
    use_utc(spark)
    paid = rollups.paid_orders(clean_sales(read_raw(spark, raw_root, "sales"))).where(
        F.col("order_date").isNotNull())
    order = [F.col("order_date").asc(), F.col("order_id").asc(), F.col("product_type").asc(),
             F.col("amount").asc_nulls_last(), F.col("product_name").asc_nulls_last()]
    first = first_per_key(paid, "student_code", order).select(
        "student_code", F.col("order_id").alias("first_order_id"), F.col("order_date").alias("first_at"),
        F.col("product_type").alias("first_product_type"))
    horizon = F.col("first_at") + F.make_dt_interval(days=F.lit(window_days))
    repeats = (
        paid.select("student_code", "order_id", "order_date")
        .join(first, "student_code")
        .where((F.col("order_id") != F.col("first_order_id")) & (F.col("order_date") >= F.col("first_at"))
               & (F.col("order_date") <= horizon))
        .select("student_code").distinct()
        .withColumn("repeat", F.lit(True))
    )
    return (
        first.join(repeats, "student_code", "left")
        .groupBy(F.col("first_product_type").alias("product_type"))
        .agg(F.count(F.lit(1)).alias("paying_students"), F.count_if(F.col("repeat")).alias("repeat_students"))
        .withColumn("repeat_rate", F.col("repeat_students") / F.col("paying_students"))
    )


def weekly_session_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per week (Monday, UTC) of session start: sessions, distinct students, total
    minutes and the mean events and minutes per session."""
    use_utc(spark)
    sessions = gap_sessions(clean_learning(read_raw(spark, raw_root, "learning")))
    per_student = sessions.groupBy(
        F.date_trunc("week", "session_start").cast("date").alias("week"), "student_code"
    ).agg(F.count(F.lit(1)).alias("sessions"), F.sum("events").alias("events"), F.sum("minutes").alias("minutes"))
    return per_student.groupBy("week").agg(
        F.sum("sessions").cast("bigint").alias("sessions"),
        F.count(F.lit(1)).alias("students"),
        F.sum("minutes").cast("bigint").alias("total_minutes"),
        (F.sum("events") / F.sum("sessions")).alias("avg_events_per_session"),
        (F.sum("minutes") / F.sum("sessions")).alias("avg_minutes_per_session"),
    )
