"""Per-student rollups of cleaned learning events and paid orders.

All metrics of one fact table are computed in a single ``groupBy().agg()``, which
Spark runs as a partial aggregate before the shuffle and a final one after it, so a
student with a huge share of the events costs one row per input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = "student_code"
QUIZ_SUBMIT = "quiz_submit"
# Trailing windows, as exact lengths in hours ending at the anchor.
WINDOW_7D_HOURS = 168
WINDOW_30D_HOURS = 720


def activity_anchor(learning: DataFrame) -> DataFrame:
    """One row: the latest cleaned event time, NULL when there are no events."""
    return learning.agg(F.max("event_time").alias("anchor"))


def anchor_value(learning: DataFrame) -> Column:
    """The anchor as a scalar subquery, evaluated once per query and reused."""
    return learning.select(F.max("event_time")).scalar()


def as_anchor(anchor: Column | str | None, learning: DataFrame) -> Column:
    if anchor is None:
        return anchor_value(learning)
    if isinstance(anchor, str):
        return F.lit(anchor).cast("timestamp")
    return anchor


def in_trailing_window(event_time: Column, anchor: Column, hours: int) -> Column:
    """anchor - hours < event_time <= anchor, on exact instants."""
    return (event_time > anchor - F.make_dt_interval(hours=F.lit(hours))) & (event_time <= anchor)


def lifetime_metrics() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_learning_events"),
        F.coalesce(F.sum(F.col("duration_minutes").cast("bigint")), F.lit(0).cast("bigint")).alias(
            "total_learning_minutes"
        ),
    ]


def with_window_flags(learning: DataFrame, anchor: Column) -> DataFrame:
    """Flag each event's trailing windows in a projection, so the anchor is never an
    aggregate argument (allowed even when the input plan is nondeterministic)."""
    t = F.col("event_time")
    return learning.withColumns({
        "_in_7d": in_trailing_window(t, anchor, WINDOW_7D_HOURS),
        "_in_30d": in_trailing_window(t, anchor, WINDOW_30D_HOURS),
    })


def trailing_metrics() -> list[Column]:
    return [
        F.count_if(F.col("_in_7d")).alias("events_last_7d"),
        F.count_if(F.col("_in_30d")).alias("events_last_30d"),
    ]


def quiz_metric(event_name: Column | None = None) -> Column:
    name = F.col("event_name") if event_name is None else event_name
    return F.count_if(name == F.lit(QUIZ_SUBMIT)).alias("quiz_submit_events")


def lifetime_activity(learning: DataFrame) -> DataFrame:
    return learning.groupBy(KEY).agg(*lifetime_metrics())


def trailing_activity_counts(learning: DataFrame, anchor: Column | str | None = None) -> DataFrame:
    flagged = with_window_flags(learning, as_anchor(anchor, learning))
    return flagged.groupBy(KEY).agg(*trailing_metrics())


def quiz_submit_counts(learning: DataFrame, event_name: Column | None = None) -> DataFrame:
    return learning.groupBy(KEY).agg(quiz_metric(event_name))


def engagement_rollup(learning: DataFrame, anchor: Column | str | None = None) -> DataFrame:
    """Lifetime, trailing and quiz metrics per student in one aggregate."""
    flagged = with_window_flags(learning, as_anchor(anchor, learning))
    return flagged.groupBy(KEY).agg(*lifetime_metrics(), *trailing_metrics(), quiz_metric())


def paid_orders(sales: DataFrame, excluded_type: str = "trial_course") -> DataFrame:
    """Silver sales rows that count as paid: a product type that is present and is
    not exactly ``excluded_type``."""
    return sales.where(F.col("product_type").isNotNull() & (F.col("product_type") != excluded_type))


def revenue_metrics() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_paid_orders"),
        F.sum("amount").alias("total_revenue"),
        F.min("order_date").alias("first_purchase_at"),
        F.max("order_date").alias("last_purchase_at"),
    ]


def revenue_rollup(paid: DataFrame) -> DataFrame:
    """Count, revenue, first and last purchase per student over paid orders."""
    return paid.groupBy(KEY).agg(*revenue_metrics())
